"""A job's output directory: versioned Parquet tables with atomic overwrite, append and upsert.

Every write goes to a new directory ``<table>/v000001``, ``v000002``, ... and is committed by
creating its metadata file. Readers use the latest committed version, so an interrupted job leaves
the previous version readable and a rerun never duplicates rows. A version may be a delta layer on
top of earlier versions, which are listed in its metadata.
"""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tiltwise.operators.ordering import first_row_per_group
from tiltwise.session import get_shared_dir, union_all
from tiltwise.sources.filesystem import HadoopPath

_log = logging.getLogger(__name__)

# Readers skip rows where this column is true. Passing such a row to ``add`` deletes its key.
TOMBSTONE_COLUMN = "_removed"

_DESCRIPTION_FILE = "_version.json"
_POINTER_FILE = "_newest"
_RETAINED_VERSIONS = 8


@dataclass(frozen=True)
class _TableVersion:
    """Metadata for one table version.

    ``below`` lists the version number and compaction ``tier`` of each older layer. A full
    snapshot has no tier.
    """

    number: int = 0
    schema: dict | None = None
    below: list[list] = field(default_factory=list)
    tier: int | None = None
    keys: Sequence[str] = ()
    newest_first: str = "_layer DESC"
    batch_id: int = -1


class Workspace:
    """Versioned tables under ``root``, by default a new subdirectory of the shared directory.

    An instance expires only versions that it wrote itself, and only once none of its last eight
    versions of that table references them.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(
            root or f"{get_shared_dir(spark)}/tiltwise-{uuid.uuid4().hex}"
        ).rstrip("/")
        self._written: dict[str, list[_TableVersion]] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def child(self, name: str) -> "Workspace":
        return Workspace(self.spark, self.path(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of matching tables and subdirectories, committed or not."""
        return HadoopPath(self.spark, self.root).glob(pattern)

    def location(self, name: str) -> str | None:
        """Return the directory of the table's latest committed version, if any."""
        number = self._newest(name).number
        return self._folder(name, number) if number else None

    def has(self, name: str) -> bool:
        return self.location(name) is not None

    def read(self, name: str) -> DataFrame:
        version = self._newest(name)
        if not version.number:
            raise FileNotFoundError(f"No complete table at {self.path(name)}")
        return self._rows(name, version)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        layer: _TableVersion = _TableVersion(),
        validate: Callable[[DataFrame], StructType] | None = None,
        compression: str | None = None,
    ) -> DataFrame:
        """Overwrite the table and return it.

        ``validate`` receives the written rows before the commit. It either raises or returns the
        schema to expose to readers. ``compression`` overrides the session's Parquet codec.
        """
        number = self._last_number(name) + 1
        path = self._folder(name, number)
        df.write.parquet(path, "errorifexists", list(partition_by) or None, compression)
        schema = (
            validate(self._scan(name, number, df.schema)) if validate else df.schema
        )
        version = replace(layer, number=number, schema=schema.jsonValue())
        HadoopPath(self.spark, f"{path}/{_DESCRIPTION_FILE}").create(
            json.dumps(asdict(version))
        )
        HadoopPath(self.spark, self.path(f"{name}/{_POINTER_FILE}")).write_text(
            str(version.number)
        )
        _log.info("Wrote %s", path)
        self._expire(name, version)
        return self._rows(name, version)

    def add(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str] = (),
        batch_id: int | None = None,
        order_by: str = _TableVersion.newest_first,
        partition_by: Sequence[str] = (),
        fan_in: int = 8,
    ) -> DataFrame:
        """Append rows, or upsert one row per key if ``keys`` is given, and return the table.

        For each key, the first row in ``order_by`` order is kept. Existing files are unchanged,
        except that ``fan_in`` layers of one tier are compacted into one layer of the next. This
        keeps read and write amplification logarithmic in the number of writes.

        A replayed ``batch_id`` is evaluated to update the streaming state, but is not written.
        """
        latest = self._newest(name)
        if batch_id is not None and batch_id <= latest.batch_id:
            df.write.format("noop").mode("append").save()
            return self._rows(name, latest)
        layers, to_compact, tier = (
            [*latest.below, [latest.number, latest.tier]] if latest.number else [],
            [],
            0,
        )
        while [layer_tier for _, layer_tier in layers[1 - fan_in :]] == [tier] * (
            fan_in - 1
        ):
            layers, to_compact, tier = (
                layers[: 1 - fan_in],
                layers[1 - fan_in :] + to_compact,
                tier + 1,
            )
        batch_id = latest.batch_id if batch_id is None else batch_id
        layer = _TableVersion(0, None, layers, tier, list(keys), order_by, batch_id)
        layer_dfs = [self._scan(name, number, df.schema) for number, _ in to_compact]
        return self.write(
            name, _merge_layers([*layer_dfs, df], layer), partition_by, layer
        )

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the table, building and writing it only if no committed version exists."""
        return self.read(name) if self.has(name) else self.write(name, build())

    def _folder(self, name: str, number: int) -> str:
        return self.path(f"{name}/v{number:06d}")

    def _last_number(self, name: str) -> int:
        """Return the highest version number, committed or not.

        The pointer file avoids a directory listing, but may be stale after an interrupted write.
        """
        pointer = HadoopPath(
            self.spark, self.path(f"{name}/{_POINTER_FILE}")
        ).try_read_text()
        versions = [f"v{pointer}"] if pointer else self.child(name).names("v[0-9]*")
        number = max((int(version[1:]) for version in versions), default=0)
        while HadoopPath(self.spark, self._folder(name, number + 1)).exists():
            number += 1
        return number

    def _newest(self, name: str) -> _TableVersion:
        for number in range(self._last_number(name), 0, -1):
            file = HadoopPath(
                self.spark, f"{self._folder(name, number)}/{_DESCRIPTION_FILE}"
            )
            if file.exists():
                return _TableVersion(**json.loads(file.read_text()))
        return _TableVersion()

    def _rows(self, name: str, version: _TableVersion) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        df = _merge_layers(
            [self._scan(name, number, schema) for number in _layer_numbers(version)],
            version,
        )
        if TOMBSTONE_COLUMN in df.columns:
            return df.where(f"{TOMBSTONE_COLUMN} IS NOT TRUE").drop(TOMBSTONE_COLUMN)
        return df

    def _scan(self, name: str, number: int, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(self._folder(name, number))
        return df.selectExpr(*(f"`{column}`" for column in schema.names))

    def _expire(self, name: str, latest: _TableVersion) -> None:
        written = [*self._written.get(name, []), latest]
        retained = {
            number
            for version in written[-_RETAINED_VERSIONS:]
            for number in _layer_numbers(version)
        }
        self._written[name] = [
            version for version in written if version.number in retained
        ]
        for version in written:
            if version.number not in retained:
                HadoopPath(self.spark, self._folder(name, version.number)).remove()


def _layer_numbers(version: _TableVersion) -> list[int]:
    return [*(number for number, _ in version.below), version.number]


def _merge_layers(layers: list[DataFrame], version: _TableVersion) -> DataFrame:
    """Union ``layers`` (given oldest first), deduplicating across them if the table has keys."""
    if len(layers) == 1 or not version.keys:
        return union_all(layers)
    combined = union_all(
        df.selectExpr("*", f"{i} AS _layer") for i, df in enumerate(layers)
    )
    return first_row_per_group(combined, version.keys, version.newest_first).drop(
        "_layer"
    )
