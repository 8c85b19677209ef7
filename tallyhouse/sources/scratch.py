"""Working space in the cluster's shared checkpoint folder, where data outlives any executor."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tallyhouse.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

NARROW_ROWS_PER_FILE = 2**17

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    """The checkpoint folder or, if none is set, one in the SQL warehouse, which is shared too."""
    configured = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        configured
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch.tmp"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty shared folder. It lasts until its `scratch_scope` or the application ends."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark), label)
    if scope := _current_scope.get():
        scope.callback(folder.release)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release the scratch folders made in this block at its end, as a job that never ends must."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute `rows` once into a scratch table and read them from there.

    This cuts the lineage, and it shows the optimizer the true size, on which it decides whether
    the rows may be broadcast.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession, label))


def materialize_narrow(rows: DataFrame, label: str) -> DataFrame:
    """Like `materialize`, for rows that take far more room in memory than in a file.

    Spark fills a reading task by compressed bytes, plus a fixed cost per file that by default
    allows it 32 files. Short files therefore bound a task's rows, however well they compress.
    """
    folder = create_scratch_folder(rows.sparkSession, label)
    return _write_and_read_back(rows, folder, maxRecordsPerFile=NARROW_ROWS_PER_FILE)


def _write_and_read_back(rows: DataFrame, folder: str, **options: int) -> DataFrame:
    rows.write.options(**options).parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def keeps_only_its_result[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Make a function of DataFrames store its result, and then release its other scratch tables."""

    @wraps(job)
    def run(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        rows = next(
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        )
        folder = create_scratch_folder(rows.sparkSession, job.__name__.strip("_"))
        with scratch_scope():
            return _write_and_read_back(job(*args, **kwargs), folder)

    return run


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like `materialize`, and count the rows while they are written."""
    written = Observation()
    stored = materialize(rows.observe(written, count("*").alias("rows")), label)
    return stored, written.get["rows"]
