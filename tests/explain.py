"""Read query plans."""

import contextlib
import io
import re

from pyspark.sql import DataFrame


def get_query_plan(frame: DataFrame, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as text:
        frame.explain(mode)
    return text.getvalue()


def get_plan_operators(frame: DataFrame) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(frame), re.MULTILINE)
