"""Size of the row batches and tasks that rows are dealt into, and which rows are moved at all."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
DOCUMENTS_PER_BATCH = 1000


def short_batches(spark: SparkSession) -> None:
    """Send whole documents to Python workers in batches of DOCUMENTS_PER_BATCH at most.

    The usual 10,000 rows are meant for numbers; as many long texts, held in several
    forms at once, fill a worker. A smaller value set by the user stays.
    """
    if not 0 < int(spark.conf.get(SETTING)) <= DOCUMENTS_PER_BATCH:
        spark.conf.set(SETTING, str(DOCUMENTS_PER_BATCH))


# Ids sent to every task at most: 16 MB of numbers.
BROADCAST_IDS = 2_000_000


def rows_of(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows whose ``column`` is among ``ids``, a table of one column that is cheap to read again.

    A join moves all texts before it knows that few are wanted. Up to BROADCAST_IDS ids
    therefore go to the rows instead; beyond that an ordinary join selects them.
    """
    wanted = ids.toDF("wanted_").distinct()
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    return rows.join(wanted, F.col(column) == F.col("wanted_"), "left_semi")


# Narrow rows, such as links or index entries, that one task takes without effort.
ROWS_PER_TASK = 1_000_000


def few_tasks(rows: DataFrame, n_rows: int) -> DataFrame:
    """``rows``, computed by no more tasks than ``n_rows`` narrow rows and the cores call for.

    Steps over small tables otherwise start a task for every shuffle partition, and where
    many such steps follow each other, that takes longer than their work.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(cores, n_rows // ROWS_PER_TASK))
