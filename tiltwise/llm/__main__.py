from tiltwise.cli import main
from tiltwise.llm import queries

main(modules=[queries])
