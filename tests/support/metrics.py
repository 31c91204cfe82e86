"""Helpers for inspecting physical plans and their metrics. AQE must be disabled."""

from pyspark.sql import DataFrame

AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}
# Write Parquet files with many row groups to mimic large tables.
SMALL_ROW_GROUPS_CONF = {"parquet.block.size": "4096"}


def get_operator_row_counts(df: DataFrame, operator: str) -> list[int]:
    """Execute `df` and return the output row count of each node whose name contains `operator`."""
    df.collect()
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if operator in node.nodeName():
            counts.append(node.metrics().apply("numOutputRows").value())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return counts


def count_rows_scanned(df: DataFrame) -> int:
    """Return the number of rows read by Parquet scans, before any Filter operator."""
    return sum(get_operator_row_counts(df, "Scan parquet"))


def get_operator_input_paths(df: DataFrame, operator: str) -> list[str]:
    """Return the input path of each node named `operator` whose only leaf is a Parquet scan."""
    paths = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == operator and (leaves := node.collectLeaves()).size() == 1:
            if leaves.head().nodeName().startswith("Scan parquet"):
                paths.append(
                    leaves.head().relation().location().rootPaths().mkString(" ")
                )
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return paths
