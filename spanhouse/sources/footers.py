"""Read row counts from Parquet footers to avoid scanning the data."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Logical plan nodes that never output more rows than they receive.
_NON_EXPANDING_NODES = ("Project", "Filter", "Union")

# Up to this many files, reading footers on the driver is faster than launching a Spark job.
_FILE_COUNT_THRESHOLD = 16


def row_count_upper_bound(df: DataFrame) -> int:
    """Return an upper bound on the row count of ``df``.

    For projections, filters and unions over Parquet tables, this is the total row count of those
    tables, and no column data is read. Any other plan falls back to ``count()``.
    """
    source_nodes = list(_iter_source_nodes(df._jdf.queryExecution().analyzed()))
    if not all(map(_is_parquet, source_nodes)):
        return df.count()
    return sum(
        _table_row_count(df.sparkSession, node.relation()) for node in source_nodes
    )


def _iter_source_nodes(plan: JavaObject) -> Iterator[JavaObject]:
    if plan.nodeName() in _NON_EXPANDING_NODES:
        children = plan.children()
        for index in range(children.size()):
            yield from _iter_source_nodes(children.apply(index))
    else:
        yield plan


def _is_parquet(plan: JavaObject) -> bool:
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def _table_row_count(spark: SparkSession, relation: JavaObject) -> int:
    files = relation.inputFiles()
    if len(files) > _FILE_COUNT_THRESHOLD:
        return spark._jsparkSession.baseRelationToDataFrame(relation).count()
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConfWithOptions(
        relation.options()
    )
    return sum(_file_row_count(spark, path, hadoop_conf) for path in files)


def _file_row_count(spark: SparkSession, uri: str, hadoop_conf: JavaObject) -> int:
    parquet = spark._jvm.org.apache.parquet.hadoop
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    reader = parquet.ParquetFileReader.open(
        parquet.util.HadoopInputFile.fromPath(path, hadoop_conf)
    )
    try:
        return reader.getRecordCount()
    finally:
        reader.close()
