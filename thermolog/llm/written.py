"""Results that several later steps read, kept in the cluster's shared folder."""

from pyspark.sql import DataFrame

from thermolog.session import ensure_checkpoint_dir


#: Makes Spark remove the shuffle files of a query when it ends, rather than once the driver collects garbage.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(rows: DataFrame) -> DataFrame:
    """The same rows, computed now and written out, so that a lost executor doesn't cost them.

    What was shuffled to compute them is removed from the executors' disks at once.
    """
    conf = rows.sparkSession.conf
    ensure_checkpoint_dir(rows.sparkSession)
    before = conf.get(REMOVE_SHUFFLES)
    conf.set(REMOVE_SHUFFLES, "true")
    try:
        return rows.select("*").checkpoint()  # a query of its own, which takes up the setting
    finally:
        conf.set(REMOVE_SHUFFLES, before)


def unused(rows: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``rows`` has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
