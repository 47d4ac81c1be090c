"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reeltrack.sources import files

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, initializing it if needed. Only local sessions may leave it unconfigured."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="reeltrack-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory, for use when no output directory is specified."""
    output_path = _unique_path(spark, label)
    log.info("%s goes to %s", label, output_path)
    return output_path


def _unique_path(spark: SparkSession, label: str) -> str:
    return files.join_path(
        get_checkpoint_dir(spark), "reeltrack", f"{label}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage and avoid recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class Scratch:
    """Context manager for a temporary directory that is created on entry and deleted on exit.

    Unlike a checkpoint, a Parquet table supports column pruning and gives Spark accurate size statistics, which
    keeps join strategy selection reliable over many iterations.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = _unique_path(spark, "scratch")

    def __enter__(self) -> "Scratch":
        files.make_folder(self._spark, self._folder)
        return self

    def __exit__(self, *_) -> None:
        fs, fs_path = files.hadoop_path(self._spark, self._folder)
        fs.delete(fs_path, True)

    def path(self) -> str:
        """Return a unique path inside the scratch directory."""
        return files.join_path(self._folder, uuid.uuid4().hex)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back. The result is valid until the context exits."""
        path = self.path()
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def store_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like ``store``, but also return the row count, computed in the same pass."""
        observation = Observation()
        stored = self.store(df.observe(observation, F.count("*").alias("rows")))
        return stored, observation.get["rows"]
