"""Helpers for inspecting executed Spark query plans."""

import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def get_shuffle_keys(df: DataFrame, having: str) -> list[set[str]]:
    """Execute `df` and return each set of shuffle keys that includes `having`, last shuffle first."""
    df.collect()
    with redirect_stdout(StringIO()) as explain_output:
        df.explain()
    final_plan = explain_output.getvalue().split("\n+- == Initial Plan ==")[0]
    shuffles = re.findall(r"- Exchange hashpartitioning\((.*)\)", final_plan)
    keys = [set(re.findall(r"(\w+)#", shuffle)) for shuffle in shuffles]
    return [columns for columns in keys if having in columns]
