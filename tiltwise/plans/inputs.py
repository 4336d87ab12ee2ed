"""Feature inputs shared by the model jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tiltwise.operators.features import to_design_matrix, sample_features, join_catalog
from tiltwise.operators.ordering import with_global_index
from tiltwise.session import checkpoint
from tiltwise.sources.tables import read_table


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with all 63 features for each catalogued recording that has samples."""
    features = sample_features(read_table(spark, data_dir, "sensor_samples"))
    return join_catalog(features, read_table(spark, data_dir, "recordings"))


@dataclass(frozen=True)
class Design:
    """Design matrix with no missing features, checkpointed so the raw data is read only once."""

    rows: DataFrame

    @classmethod
    def from_samples(cls, spark: SparkSession, data_dir: str) -> "Design":
        return cls(checkpoint(to_design_matrix(load_features(spark, data_dir))))

    @classmethod
    def from_files(cls, features: DataFrame) -> "Design":
        """Build the design matrix with IDs in file name order, so ID tie-breaks follow the name."""
        return cls(
            with_global_index(to_design_matrix(features), ["file_name"], "recording_id")
        )

    @property
    def train(self) -> DataFrame:
        return self.rows.where("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.where("split = 'test'")
