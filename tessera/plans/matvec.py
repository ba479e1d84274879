"""Sparse matrix-vector jobs over tagged ``M``/``V`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import matvec as ops
from tessera.session import state_dir
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table, table_path


def parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_lines(read_table(spark, data_dir, "matvec_lines"))


def matvec_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line as a typed cell, vector entry or rejected line."""
    return parsed(spark, data_dir)


def run_matvec_parse(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write parsed cells and entries, and quarantine rejected lines, replacing old output."""
    p = parsed(spark, data_dir)
    write_table(p.where("kind <> 'rejected'"), f"{out_dir.rstrip('/')}/parsed")
    write_table(p.where("kind = 'rejected'").select("line"), f"{out_dir.rstrip('/')}/quarantine")


# Parsing in SQL: trimmed tab fields, cell when the tag holds 'M', a finite decimal value.
PARSED_SQL = r"""
SELECT CASE WHEN NOT ok THEN 'rejected' WHEN is_cell THEN 'cell' ELSE 'vector' END AS kind,
       CASE WHEN ok THEN f[2] END AS row_id, CASE WHEN ok AND is_cell THEN f[3] END AS col_id,
       CASE WHEN ok THEN TRY_CAST(raw AS DOUBLE) END AS value, line
FROM (SELECT *, (CASE WHEN is_cell THEN len(f) = 4 ELSE len(f) = 3 END)
                AND coalesce(regexp_full_match(raw, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                             AND isfinite(TRY_CAST(raw AS DOUBLE)), false) AS ok
      FROM (SELECT *, CASE WHEN is_cell THEN f[4] ELSE f[3] END AS raw
            FROM (SELECT line, f, contains(f[1], 'M') AS is_cell
                  FROM (SELECT line, list_transform(string_split(line, chr(9)), lambda x: trim(x)) AS f
                        FROM matvec_lines))))"""

MATVEC_PARSE_SQL = PARSED_SQL


def cell_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matrix cell times the vector entry of its column (0 when missing)."""
    p = parsed(spark, data_dir)
    return ops.cell_products(ops.cells(p), ops.vector(p))


CELL_PRODUCTS_SQL = f"""
WITH p AS ({PARSED_SQL})
SELECT c.row_id, c.col_id, c.value * coalesce(v.value, 0) AS product
FROM (SELECT * FROM p WHERE kind = 'cell') c LEFT JOIN (SELECT * FROM p WHERE kind = 'vector') v ON c.col_id = v.row_id"""


def matvec_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One matrix-vector product as ``(id, value, line)`` with readable ``V`` lines."""
    p = parsed(spark, data_dir)
    return ops.vector_lines(ops.matvec(ops.cells(p), ops.vector(p)))


def run_matvec_step(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the product vector as ``V`` lines, replacing earlier output."""
    matvec_step(spark, data_dir).select("line").write.mode("overwrite").text(out_path)


MATVEC_STEP_SQL = f"""
WITH c AS ({CELL_PRODUCTS_SQL})
SELECT row_id AS id, sum(product) AS value, 'V' || chr(9) || row_id || chr(9) || CAST(sum(product) AS VARCHAR) AS line
FROM c GROUP BY row_id"""


def matrix_power_iterations(spark: SparkSession, data_dir: str, steps: int = 10) -> DataFrame:
    """The vector after ``steps`` repeated products, resumable from its last finished step."""
    p = parsed(spark, data_dir)
    state = state_dir(spark, "matrix_power", table_path(data_dir, "matvec_lines"), steps)
    return ops.power_iterations(ops.cells(p), ops.vector(p), steps, state)


def matrix_power_sql(steps: int = 10) -> str:
    parts = []
    prev = "v0"
    for i in range(1, steps + 1):
        cur = f"v{i}"
        parts.append(f"""{cur} AS (SELECT ids.id, coalesce(s.value, 0) AS value FROM ids LEFT JOIN
  (SELECT c.row_id, sum(c.value * {prev}.value) AS value FROM c JOIN {prev} ON c.col_id = {prev}.id GROUP BY c.row_id) s
  ON ids.id = s.row_id)""")
        prev = cur
    return f"""
WITH p AS ({PARSED_SQL}),
c AS (SELECT row_id, col_id, value FROM p WHERE kind = 'cell'),
v AS (SELECT row_id AS id, value FROM p WHERE kind = 'vector'),
ids AS (SELECT row_id AS id FROM c UNION SELECT col_id FROM c UNION SELECT id FROM v),
v0 AS (SELECT ids.id, coalesce(v.value, 0) AS value FROM ids LEFT JOIN v ON ids.id = v.id),
{",".join(parts)}
SELECT id, value FROM {prev}"""


MATRIX_POWER_ITERATIONS_SQL = matrix_power_sql()
