"""File keys of the landing zone.

Trip files sit at ``raw/<dataset>/YYYY/MM/<dataset>_YYYY-MM_NNN.parquet``; the
month of a file is the first ``<dataset>_YYYY-MM`` in its key.  One shared
definition builds and parses these keys everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.settings import DATASET, LANDING_ROOT_PREFIX


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_root(path: Column | str, root_prefix: str = LANDING_ROOT_PREFIX) -> Column:
    """The key relative to the landing root: ``raw/a/b`` becomes ``a/b``."""
    p = _col(path)
    return F.when(p.startswith(root_prefix), F.substring(p, len(root_prefix) + 1, 1 << 30)).otherwise(p)


def strip_root_sql(column_sql: str, root_prefix: str = LANDING_ROOT_PREFIX) -> str:
    """:func:`strip_root` as SQL text, for ``selectExpr``."""
    return (
        f"CASE WHEN startswith({column_sql}, '{root_prefix}') "
        f"THEN substring({column_sql}, {len(root_prefix) + 1}) ELSE {column_sql} END"
    )


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def month_tag_sql(path: str, dataset: str = DATASET) -> str:
    """SQL: the first ``<dataset>_YYYY-MM`` in column ``path``, or NULL when there is none.

    One regular-expression match per row; year and month are then cut from
    the fixed positions of the tag.
    """
    tag = f"regexp_extract({_quoted(path)}, '{dataset}_[0-9]{{4}}-[0-9]{{2}}', 0)"
    return f"nullif({tag}, '')"


def file_year_sql(path: str, dataset: str = DATASET) -> str:
    return f"CAST(substring({month_tag_sql(path, dataset)}, {len(dataset) + 2}, 4) AS INT)"


def file_month_sql(path: str, dataset: str = DATASET) -> str:
    return f"CAST(substring({month_tag_sql(path, dataset)}, {len(dataset) + 7}, 2) AS INT)"


def month_start_sql(year: str, month: str) -> str:
    """SQL: day 1 of the month; months above 12 roll into later years.

    Built as January 1 plus (month - 1) calendar months so that an odd month
    number never raises.  NULL when either part is NULL.
    """
    return f"add_months(make_date({year}, 1, 1), {month} - 1)"


def file_start_date_sql(path: str, dataset: str = DATASET) -> str:
    return month_start_sql(file_year_sql(path, dataset), file_month_sql(path, dataset))


def file_end_date_sql(path: str, dataset: str = DATASET) -> str:
    return f"add_months({file_start_date_sql(path, dataset)}, 1)"


def file_year(path: str, dataset: str = DATASET) -> Column:
    """Year of the first month tag in the key of column ``path``; NULL when there is none."""
    return F.expr(file_year_sql(path, dataset))


def file_month(path: str, dataset: str = DATASET) -> Column:
    """Month of the first month tag in the key, as written (13 stays 13)."""
    return F.expr(file_month_sql(path, dataset))


def month_start(year: str, month: str) -> Column:
    """Day 1 of month ``month`` of year ``year`` (column names); 13 rolls over."""
    return F.expr(month_start_sql(_quoted(year), _quoted(month)))


def file_start_date(path: str, dataset: str = DATASET) -> Column:
    """First day of the file's month."""
    return F.expr(file_start_date_sql(path, dataset))


def file_end_date(path: str, dataset: str = DATASET) -> Column:
    """First day of the month after the file's month: an exclusive bound."""
    return F.expr(file_end_date_sql(path, dataset))


def month_prefix(year: Column | str, month: Column | str, dataset: str = DATASET) -> Column:
    """Zero-padded landing prefix of a month: ``raw/<dataset>/YYYY/MM/``."""
    return F.format_string(f"{LANDING_ROOT_PREFIX}{dataset}/%04d/%02d/", _col(year), _col(month))


def month_file_name(year: Column | str, month: Column | str, dataset: str = DATASET) -> Column:
    """File name of a month: ``<dataset>_YYYY-MM.parquet``."""
    return F.format_string(f"{dataset}_%04d-%02d.parquet", _col(year), _col(month))


def month_file_key(year: Column | str, month: Column | str, dataset: str = DATASET) -> Column:
    """Full landing key of a month's file: prefix followed by the file name."""
    return F.concat(month_prefix(year, month, dataset), month_file_name(year, month, dataset))


def python_month_prefix(year: int, month: int, dataset: str = DATASET) -> str:
    """The same prefix as :func:`month_prefix`, for driver-side paths."""
    return f"{LANDING_ROOT_PREFIX}{dataset}/{year:04d}/{month:02d}/"


def python_month_file_key(year: int, month: int, dataset: str = DATASET) -> str:
    """The same key as :func:`month_file_key`, for driver-side paths."""
    return f"{python_month_prefix(year, month, dataset)}{dataset}_{year:04d}-{month:02d}.parquet"
