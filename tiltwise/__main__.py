from tiltwise.cli import main

main()
