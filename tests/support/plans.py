import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_downstream_operators(plan: str, substring: str) -> list[str]:
    """Return each plan operator containing ``substring``, along with the operators downstream of it."""
    path, operators = {}, []
    for line in plan.splitlines():
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        path = {
            level: ancestor for level, ancestor in path.items() if level < depth
        } | {depth: operator}
        operators += path.values() if substring in operator else []
    return operators
