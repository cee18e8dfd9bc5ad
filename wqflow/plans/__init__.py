"""Jobs: each function takes (spark, data_dir) plus options, reads the source tables and returns a DataFrame.

Jobs that must persist results write them under the session's storage root
(``spark.checkpoint.dir``) and return the written table read back.
"""

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB SQL stating what job ``name`` returns, used to test it.

    ``{other_job}`` in a file stands for the rows of that job.
    """
    text = resources.files("wqflow.plans").joinpath("sql", f"{name}.sql").read_text()
    return re.sub(r"\{([a-z]\w+)\}", lambda job: f"(\n{reference_sql(job[1])})", text)


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("wqflow.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
