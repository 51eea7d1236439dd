"""Landed CSV files as a named table that is read where it lies.

The table is a view over the folder. Its files are listed and parsed anew by every query, so a file that lands
later shows up without registering again, and no data is copied.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from farebox.schemas import family as family_of
from farebox.sources.landed import family_glob

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")

#: Text that parses under a type; anything else is NULL. Strings are taken as they are.
_FORMS = {
    "int": r"^[+-]?\d+$",
    "bigint": r"^[+-]?\d+$",
    "double": r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$",
    "timestamp_ntz": r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$",
}


def _typed(position: int, name: str, kind: str) -> str:
    value = f"get(fields, {position})"
    if kind in _FORMS:
        value = f"CASE WHEN {value} RLIKE r'{_FORMS[kind]}' THEN try_cast({value} AS {kind}) END"
    return f"{value} AS {name}"


def _quoted(text: str) -> str:
    """A text as an SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_landed_table(spark: SparkSession, name: str, folder: str, family: str) -> DataFrame:
    """Register a family's landed CSV files below ``folder`` as table ``name``, replacing an earlier one.

    The table has the family's columns, one row per data line of every file in any subfolder. Header lines,
    wherever a file repeats its own, and empty lines give no row. A field that does not parse is NULL, as
    is a missing one; no line is dropped for a bad field.

    A line is a header when it equals its file's first line. A second, grouped scan finds those and keeps a
    digest for each file, which is broadcast: no more than the file list that every scan holds. The folder
    must exist and hold a file when the table is registered.
    """
    if not _NAME.match(name):
        raise ValueError(f"invalid table name {name!r}")
    columns = ",\n       ".join(_typed(i, n, t) for i, (n, t) in enumerate(family_of(family).columns))
    path = folder.replace("`", "``")
    spark.sql(f"""
CREATE OR REPLACE VIEW {name} AS
WITH lines AS (
  SELECT regexp_replace(value, r'\\r$', '') AS line, _metadata.file_path AS file,
         _metadata.file_block_start AS block, monotonically_increasing_id() AS place
  FROM text.`{path}` WITH ('lineSep' = '\\n', 'recursiveFileLookup' = 'true',
                           'pathGlobFilter' = {_quoted(family_glob(family))})),
headers AS (
  SELECT file, min_by(md5(ltrim('\\uFEFF', line)), place) AS header FROM lines WHERE block = 0 GROUP BY file),
data AS (
  SELECT /*+ BROADCAST(headers) */
         transform(split(line, ',', -1), f -> nullif(regexp_replace(f, r'^"(.*)"$', '$1'), '')) AS fields
  FROM lines JOIN headers USING (file)
  WHERE line <> '' AND md5(ltrim('\\uFEFF', line)) <> header)
SELECT {columns}
FROM data""")
    return spark.table(name)
