"""DuckDB SQL reference implementations of the jobs that produce exact results.

The queries favour clarity over scalability and share no logic with the Spark code, so tests can
compare the two. A query may select from another by its file name, and may use the macros below
as `{{name(column)}}`.
"""

import re
from importlib.resources import files

_SPACE = r"[\t-\r\x{85}\p{Z}]"
_TRIMMED = rf"regexp_replace(@, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
_CLOCK = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# `@` is a placeholder for the column name.
EXPRESSIONS = {
    "space": _SPACE,
    "trim": _TRIMMED,
    "present": """CASE WHEN @ NOT IN
        ('', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NULL', 'null', 'NaN', 'nan', 'None')
        THEN @ END""",
    "bigint": rf"""CASE WHEN regexp_full_match({_TRIMMED}, '[+-]?[0-9]+(\.0+)?')
        THEN try_cast(split_part({_TRIMMED}, '.', 1) AS BIGINT) END""",
    "double": rf"""CASE WHEN regexp_full_match({_TRIMMED}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({_TRIMMED} AS DOUBLE)) THEN try_cast({_TRIMMED} AS DOUBLE) END""",
    "boolean": f"""CASE WHEN lower({_TRIMMED}) IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN lower({_TRIMMED}) IN ('false', 'f', 'no', 'n', '0') THEN false END""",
    "time": rf"""CASE WHEN {_TRIMMED} NOT LIKE '0000%'
        AND regexp_full_match({_TRIMMED}, '\d{{4}}-\d\d-\d\d([ T]{_CLOCK}(\.\d{{1,6}})?)?')
        THEN try_cast({_TRIMMED} AS TIMESTAMP) END""",
    "title": r"""CASE WHEN @ = '' THEN '' ELSE array_to_string([upper(piece[1]) || lower(piece[2:])
        FOR piece IN regexp_extract_all(@, '\pL+|\PL+')], '') END""",
    "fold": "translate(@, 'аосерхуікТВНМАОСЕ', 'aocepxyikTBHMAOCE')",
    "date_key": "CAST(strftime(@, '%Y%m%d') AS INTEGER)",
    "time_key": "CAST(strftime(@, '%H%M%S') AS INTEGER)",
    "snap": "CASE WHEN abs(@) <= 0.000001 THEN 0 ELSE @ END",
}


def has_sql(name: str) -> bool:
    return (files(__name__) / f"{name}.sql").is_file()


def sql_for(name: str) -> str:
    """Build a self-contained query over the input tables that returns the result of job `name`."""
    ctes: dict[str, str] = {}

    def add_cte(cte: str) -> None:
        sql = (files(__name__) / f"{cte}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency not in ctes and has_sql(dependency):
                add_cte(dependency)
        ctes[cte] = re.sub(
            r"\{\{(\w+)\(([\w.]*)\)\}\}",
            lambda m: EXPRESSIONS[m[1]].replace("@", m[2]),
            sql,
        )

    add_cte(name)
    definitions = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{sql})" for cte, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
