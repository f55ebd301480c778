"""Decisions taken per arrived file: admission by extension, header normalising and routing.

Only the manifest (one row per file) is read here; file contents are never touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonelake.functions.cells import normalize_header_name
from phonelake.schemas import DECLARED_ROUTING, ROUTING

# Extensions, compared lower-cased, that the loaders accept.
ACCEPTED_EXTENSIONS: tuple[str, ...] = ("csv", "xlsx")


def file_name(path: Column) -> Column:
    """The text of the path after its last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_admitted(path: Column) -> Column:
    """True when the file name has a '.' and its last extension, lower-cased, is accepted."""
    name = file_name(path)
    ext = F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))
    return F.coalesce(name.contains(".") & ext.isin(*ACCEPTED_EXTENSIONS), F.lit(False))


def normalized_header(header: Column) -> Column:
    return F.transform(header, lambda h: normalize_header_name(h))


def routed_table(names: Column, strict: bool = False) -> Column:
    """First stored table whose signature is contained in the normalised header names, else NULL.

    ``strict`` routes on the stored tables' full column lists, derived columns included.
    """
    routing = DECLARED_ROUTING if strict else ROUTING
    expr = None
    for table, signature in routing:
        sig = F.array(*[F.lit(s) for s in signature])
        cond = F.size(F.array_except(sig, names)) == 0
        expr = F.when(cond, F.lit(table)) if expr is None else expr.when(cond, F.lit(table))
    return expr.otherwise(F.lit(None).cast("string"))


def admit_files(files: DataFrame) -> DataFrame:
    """file_id, path, admitted: whether the loader accepts the file by its name."""
    return files.select("file_id", "path", is_admitted(F.col("path")).alias("admitted"))


def normalize_headers(files: DataFrame) -> DataFrame:
    """One row per header cell: file_id, position (1-based), raw_name, name."""
    cells = files.select("file_id", F.posexplode("header").alias("pos", "raw_name"))
    return cells.select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        normalize_header_name(F.col("raw_name")).alias("name"),
    )


def route_by_header(files: DataFrame, strict: bool = False) -> DataFrame:
    """file_id, target_table: the stored table the file's rows belong to, or NULL."""
    return files.select(
        "file_id", routed_table(normalized_header(F.col("header")), strict).alias("target_table")
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Manifest plus admitted, layout (normalised header), target_table and status.

    status is 'refused' for a name the loader does not accept, 'unrouted' for an admitted file
    whose header matches no table, and 'loaded' otherwise. target_table is the header's route
    whatever the status. has_name and has_email tell whether
    the header carries the optional Name and Email Id columns.
    """
    layout = normalized_header(F.col("header"))
    admitted = is_admitted(F.col("path"))
    target = routed_table(layout)
    return files.select(
        "file_id",
        "path",
        "header",
        "byte_size",
        "received_at",
        admitted.alias("admitted"),
        layout.alias("layout"),
        target.alias("routed_to"),
        F.when(~admitted, "refused").when(target.isNull(), "unrouted").otherwise("loaded").alias("status"),
        target.alias("target_table"),
        F.array_contains(layout, "name").alias("has_name"),
        F.array_contains(layout, "email_id").alias("has_email"),
    )


def header_layouts(files: DataFrame) -> DataFrame:
    """One row per distinct normalised header among admitted files, with files, bytes and route."""
    admitted = files.where(is_admitted(F.col("path"))).select(
        normalized_header(F.col("header")).alias("layout"), "byte_size", "received_at"
    )
    grouped = admitted.groupBy("layout").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("byte_size").cast("long").alias("bytes"),
        F.min("received_at").alias("first_received"),
    )
    return grouped.select(
        "layout", "files", "bytes", routed_table(F.col("layout")).alias("target_table"), "first_received"
    )
