"""Recursive artifact scan of buffer rows: addresses, gzip members and zip entries.

A *buffer* row has key columns, ``data_start``, ``text`` (bytes as ISO-8859-1
text, U+0100 for absent bytes), ``own_start``/``own_end`` and ``more_after``.
Top-level addresses are found by native expressions before any Python work; a
native ``contains`` gate sends only buffers holding a container signature to the
tree walker; addresses inside inflated layers are found natively again on the
walker's output. The whole scan is one narrow stage with no shuffle.

Findings have the columns ``recursion_prefix``, ``byte_offset``,
``artifact_class``, ``artifact``, ``depth`` and ``lineage`` after the keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import codecs
from ..functions.emails import with_email_hits
from ..functions.patterns import resolve, with_pattern_hits
from ..functions.terms import term_hits
from ..schemas import LINEAGE_TYPE
from .walker import DEFAULT_MAX_DEPTH, walk_buffers

ALL_CLASSES = ("email", "gzip", "zip")
_SIGNATURES = {"gzip": "\x1f\x8b\x08", "zip": "PK\x03\x04"}


def recursion_prefix(lineage: Column) -> Column:
    """Forensic path of the enclosing containers, such as ``4096-ZIP-120-GZIP``."""
    return F.array_join(
        F.transform(lineage, lambda x: F.concat(x["byte_offset"].cast("string"), F.lit("-"), F.upper(x["artifact_class"]))),
        "-",
    )


def forensic_path(prefix: Column, byte_offset: Column) -> Column:
    """``prefix-offset``, or just the offset at top level."""
    return F.when(prefix == "", byte_offset.cast("string")).otherwise(F.concat(prefix, F.lit("-"), byte_offset.cast("string")))


def signature_gate(text: Column, classes) -> Column:
    conds = [text.contains(_SIGNATURES[c]) for c in classes if c in _SIGNATURES]
    if not conds:
        return F.lit(False)
    gate = conds[0]
    for c in conds[1:]:
        gate = gate | c
    return gate


_HITS_DDL = "array<struct<byte_offset:bigint,artifact:string,artifact_class:string>>"


def _with_top_hits(df: DataFrame, out: str, emails: bool, patterns: dict, terms=None, more: Column | None = None) -> DataFrame:
    """Add ``out``: owned addresses, pattern matches and terms of the ``text`` column, in one array."""
    parts = []
    args = (F.col("text"), F.col("data_start"), F.col("own_start"), F.col("own_end"))
    if emails:
        df = with_email_hits(df, *args, out=f"{out}_email")
        parts.append(F.transform(f"{out}_email", lambda h: F.struct(
            h["byte_offset"].alias("byte_offset"), h["artifact"].alias("artifact"), F.lit("email").alias("artifact_class"))))
    for i, (name, regex) in enumerate(sorted(patterns.items())):
        df = with_pattern_hits(df, F.col("text"), name, regex, *args[1:], out=f"{out}_x{i}", more=more)
        parts.append(F.col(f"{out}_x{i}"))
    if terms is not None:
        df = df.withColumn(f"{out}_terms", F.when(F.col("text").isNotNull(), term_hits(terms, *args)))
        parts.append(F.coalesce(f"{out}_terms", F.array().cast(_HITS_DDL)))
    combined = F.concat(*parts) if len(parts) > 1 else (parts[0] if parts else F.array().cast(_HITS_DDL))
    temps = [c for c in df.columns if c.startswith(f"{out}_")]
    return df.withColumn(out, combined.cast(_HITS_DDL)).drop(*temps)


def _finding(prefix, offset, cls, artifact, depth, lineage) -> Column:
    return F.struct(
        prefix.alias("recursion_prefix"),
        offset.cast("bigint").alias("byte_offset"),
        cls.alias("artifact_class"),
        artifact.alias("artifact"),
        depth.cast("bigint").alias("depth"),
        lineage.alias("lineage"),
    )


def scan_buffers(
    buffers: DataFrame,
    key_names: list[str],
    classes=ALL_CLASSES,
    max_depth: int = DEFAULT_MAX_DEPTH,
    budget: int = codecs.DEFAULT_BUDGET,
    known=None,
    keep_unresolved: bool = False,
    scanners=None,
    terms=None,
    longest_term: int = 0,
    top_terms: bool = True,
    keep_known: bool = False,
) -> DataFrame:
    """Findings of every buffer, at every depth.

    ``terms`` is a broadcast list to search for (see :mod:`strata.functions.terms`), whose
    longest has ``longest_term`` bytes; without ``top_terms`` only inflated bytes are searched.

    ``scanners`` adds further artifact types by name (see
    :mod:`strata.functions.patterns`); they are applied at every level, like
    addresses.

    ``known`` is a broadcast set of digests whose containers are dropped with
    their contents, or None. With ``keep_unresolved`` the result also has rows of
    class ``unresolved`` for containers that need more bytes than the buffer has. Rows in the
    optional array column ``notes`` (``byte_offset``, ``artifact``, ``artifact_class``) are
    passed on next to the findings of their buffer, as read errors are.

    With ``keep_known`` each container dropped for its digest leaves one row of class ``known``.
    """
    classes = tuple(c for c in ALL_CLASSES if c in classes)
    patterns = resolve(scanners)
    text = F.col("text")
    notes = ["notes"] if "notes" in buffers.columns else []
    df = buffers.select(*key_names, "data_start", "text", "own_start", "own_end", "more_after", *notes)
    df = _with_top_hits(df, "hits", "email" in classes, patterns, terms if top_terms else None, F.coalesce("more_after", F.lit(False)))
    if notes:
        df = df.withColumn("hits", F.concat(F.coalesce("hits", F.array().cast(_HITS_DDL)), F.col("notes").cast(_HITS_DDL)))
    prepared = df.select(
        *key_names,
        "data_start",
        F.when(signature_gate(text, classes), text).alias("text"),
        "own_start",
        "own_end",
        F.coalesce(F.col("more_after"), F.lit(False)).alias("more_after"),
        "hits",
    )
    walked = walk_buffers(prepared, key_names, classes, max_depth, budget, known, with_hits=True,
                          emit_layers=("email" in classes) or bool(patterns) or terms is not None, overlap=longest_term + 1, whole_lines=bool(patterns), emit_known=keep_known)
    walked = _with_top_hits(walked, "layer_hits", "email" in classes, patterns, terms)

    empty_lineage = F.array().cast(LINEAGE_TYPE)
    lineage = F.col("lineage")
    prefix = recursion_prefix(lineage)
    top = F.transform(
        F.col("hits"), lambda h: _finding(F.lit(""), h["byte_offset"], h["artifact_class"], h["artifact"], F.lit(0), empty_lineage)
    )
    container = F.array(
        _finding(prefix, F.col("byte_offset"), F.col("artifact_class"), F.coalesce("status", "md5"), F.size(lineage), lineage)
    )
    known_row = F.array(_finding(prefix, F.col("byte_offset"), F.lit("known"), F.col("md5"), F.size(lineage), lineage))
    layer = F.transform(
        F.col("layer_hits"),
        lambda h: _finding(prefix, h["byte_offset"], h["artifact_class"], h["artifact"], F.size(lineage), lineage),
    )
    unresolved = F.array(
        _finding(F.lit(""), F.col("byte_offset"), F.lit("unresolved"), F.col("artifact_class"), F.lit(0), empty_lineage)
    )
    kind = F.col("kind")
    rows = F.when(kind == "top", top).when(kind == "container", container).when(kind == "known", known_row).when(kind == "layer", layer)
    if keep_unresolved:
        rows = rows.when(kind == "unresolved", unresolved)
    return walked.select(*key_names, F.inline(rows))
