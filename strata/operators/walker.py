"""Container tree walk: carve, inflate, fingerprint and descend, inside Arrow tasks.

Spark SQL has no inflate function, so this is the one place where bytes enter
Python. Each input row is a *buffer*: key columns, ``data_start`` (offset of its
first byte), ``text`` (the bytes as ISO-8859-1 text; the character U+0100 marks
absent bytes), the owned anchor range ``[own_start, own_end)`` and
``more_after`` (bytes may follow the end of the buffer). For every container
signature whose first byte the buffer owns, the walker inflates the container,
labels it with the MD5 of its inflated bytes or a failure status, drops it when
it is empty or known, and walks its content with an explicit stack down to the
depth limit.

Output rows have a ``kind``:

* ``top`` carries the input row's precomputed top-level ``hits`` unchanged;
* ``container`` is one carved container with its enclosing ``lineage``; its ``own_end`` is the
  number of bytes that it yields, also where it fails;
* ``layer`` is one piece of an inflated buffer, with the usual chunk overlap,
  to be scanned for addresses by native expressions downstream;
* ``unresolved`` marks a container whose input ran past the end of the buffer
  while more bytes exist; the caller re-reads it with a longer buffer.

Rows are yielded in Arrow batches bounded by byte size, so one bomb or one huge
archive never builds an unbounded batch.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..functions import codecs
from ..functions.positions import GAP
from ..schemas import LINEAGE_TYPE
from ..session import prepare

_GAP_RUNS = re.compile(GAP + "+")
HEAD = 64
TAIL = 536
DEFAULT_MAX_DEPTH = 8
LAYER_PIECE = 1024 * 1024
BATCH_BYTES = 4 * 1024 * 1024
BATCH_ROWS = 4096

_LINEAGE_ARROW = pa.list_(
    pa.struct([("byte_offset", pa.int64()), ("artifact_class", pa.string()), ("md5", pa.string())])
)
HITS_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("byte_offset", T.LongType()),
            T.StructField("artifact", T.StringType()),
            T.StructField("artifact_class", T.StringType()),
        ]
    )
)

_WALK_FIELDS = [
    T.StructField("kind", T.StringType()),
    T.StructField("lineage", LINEAGE_TYPE),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("artifact_class", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("inflated_length", T.LongType()),
    T.StructField("md5", T.StringType()),
    T.StructField("data_start", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("own_start", T.LongType()),
    T.StructField("own_end", T.LongType()),
]


def walk_schema(key_fields: list[T.StructField], with_hits: bool) -> T.StructType:
    fields = list(key_fields) + list(_WALK_FIELDS)
    if with_hits:
        fields.append(T.StructField("hits", HITS_TYPE))
    return T.StructType(fields)


class _Out:
    """Column buffers for walker rows, flushed by size."""

    def __init__(self):
        self.rows: list[int] = []
        self.cols: dict[str, list] = {f.name: [] for f in _WALK_FIELDS}
        self.bytes = 0

    def add(self, src_row: int, **values):
        self.rows.append(src_row)
        for name, col in self.cols.items():
            col.append(values.get(name))
        text = values.get("text")
        self.bytes += 64 + (len(text) if text else 0)

    def full(self) -> bool:
        return self.bytes >= BATCH_BYTES or len(self.rows) >= BATCH_ROWS

    def flush(self, batch: pa.RecordBatch, key_names: list[str], schema: pa.Schema, with_hits: bool):
        if not self.rows:
            return None
        idx = pa.array(self.rows, pa.int64())
        arrays = [batch.column(batch.schema.get_field_index(k)).take(idx) for k in key_names]
        for f in _WALK_FIELDS:
            arrays.append(pa.array(self.cols[f.name], type=schema.field(f.name).type))
        if with_hits:
            arrays.append(pa.nulls(len(self.rows), type=schema.field("hits").type))
        out = pa.RecordBatch.from_arrays(arrays, schema=schema)
        self.__init__()
        return out


_CONTROL = re.compile(rb"[\x00-\x08\x0a-\x1f\x7f]")


def _layer_pieces(data: bytes, piece: int, overlap: int = TAIL, whole_lines: bool = False):
    """Pieces of an inflated buffer with the address overlap at both edges.

    With ``whole_lines`` a piece goes on to the next control byte, which no value holds.
    """
    n = len(data)
    for cs in range(0, n, piece):
        ds = max(0, cs - HEAD)
        de = min(n, cs + piece + overlap)
        if whole_lines and de < n:
            end = _CONTROL.search(data, de)
            de = end.start() if end else n
        yield ds, data[ds:de].decode("latin-1"), cs, min(n, cs + piece)


def make_walker(
    key_names: list[str],
    out_schema: T.StructType,
    classes: tuple[str, ...],
    max_depth: int,
    budget: int,
    known,
    emit_layers: bool,
    emit_empty: bool,
    with_hits: bool,
    layer_piece: int = LAYER_PIECE,
    emit_payloads: bool = False,
    pieces=_layer_pieces,
    emit_known: bool = False,
):
    """Build the ``mapInArrow`` function. ``known`` is a broadcast set of digests or None."""
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(out_schema)
    container_classes = tuple(c for c in classes if c in ("gzip", "zip"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_set = known.value if known is not None else None
        for batch in batches:
            n_rows = batch.num_rows
            if with_hits:
                idx = pa.array(range(n_rows), pa.int64())
                arrays = [batch.column(batch.schema.get_field_index(k)).take(idx) for k in key_names]
                for f in _WALK_FIELDS:
                    if f.name == "kind":
                        arrays.append(pa.array(["top"] * n_rows, pa.string()))
                    else:
                        arrays.append(pa.nulls(n_rows, type=arrow_schema.field(f.name).type))
                arrays.append(batch.column(batch.schema.get_field_index("hits")).cast(arrow_schema.field("hits").type))
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
            if not container_classes:
                continue
            texts = batch.column(batch.schema.get_field_index("text"))
            starts = batch.column(batch.schema.get_field_index("data_start")).to_pylist()
            own_s = batch.column(batch.schema.get_field_index("own_start")).to_pylist()
            own_e = batch.column(batch.schema.get_field_index("own_end")).to_pylist()
            more = batch.column(batch.schema.get_field_index("more_after")).to_pylist()
            out = _Out()
            for r in range(n_rows):
                text = texts[r].as_py()  # one buffer at a time, since each may be long
                if not text:
                    continue
                base = starts[r]
                gaps = None
                if GAP in text:
                    gaps = [m.start() for m in _GAP_RUNS.finditer(text)]
                    buf = text.replace(GAP, "\x00").encode("latin-1")
                else:
                    buf = text.encode("latin-1")
                lo = max(0, own_s[r] - base)
                hi = min(len(buf), own_e[r] - base)
                for pos, cls in codecs.signature_positions(buf, lo, hi, container_classes):
                    limit = len(buf)
                    if gaps is not None:
                        g = bisect.bisect_left(gaps, pos)
                        if g < len(gaps):
                            limit = gaps[g]
                            if limit < pos + 4:
                                continue
                    res = codecs.inflate(buf, pos, cls, budget, limit)
                    if res.ran_out and limit == len(buf) and more[r]:
                        out.add(r, kind="unresolved", lineage=[], byte_offset=base + pos, artifact_class=cls)
                        continue
                    for _ in _descend(out, r, res, base + pos, cls, [], known_set, max_depth, budget,
                                      container_classes, emit_layers, emit_empty, layer_piece, emit_payloads, pieces, emit_known):
                        yield out.flush(batch, key_names, arrow_schema, with_hits)
            flushed = out.flush(batch, key_names, arrow_schema, with_hits)
            if flushed is not None:
                yield flushed

    return walk


def _descend(out: _Out, r: int, first: codecs.Inflated, first_offset: int, first_cls: str, lineage0: list,
             known_set, max_depth: int, budget: int, classes, emit_layers: bool, emit_empty: bool, layer_piece: int,
             emit_payloads: bool = False, pieces=_layer_pieces, emit_known: bool = False) -> Iterator[None]:
    """Emit one container and everything below it, depth first, with an explicit stack.

    Yields whenever ``out`` is full, so that the caller can flush it.

    Children are inflated only when popped, so memory holds the buffers on the
    current path and not all siblings at once.
    """
    stack: list = [(first, None, first_offset, first_cls, lineage0)]
    while stack:
        res, parent, offset, cls, lineage = stack.pop()
        if res is None:
            res = codecs.inflate(parent, offset, cls, budget)
        depth = len(lineage)
        if res.status is None and not res.data:
            if emit_empty:
                out.add(r, kind="container", lineage=lineage, byte_offset=offset, artifact_class=cls,
                        status=None, inflated_length=0, md5=res.md5)
            continue
        md5 = res.md5 if res.status is None else None
        label = res.status or md5
        if known_set is not None and label in known_set:
            if emit_known:
                out.add(r, kind="known", lineage=lineage, byte_offset=offset, artifact_class=cls, md5=md5)
                if out.full():
                    yield
            continue
        payload = res.data.decode("latin-1") if emit_payloads and res.status is None else None
        out.add(r, kind="container", lineage=lineage, byte_offset=offset, artifact_class=cls,
                status=res.status, inflated_length=len(res.data) if res.status is None else None, md5=md5,
                own_end=len(res.data), text=payload)
        if out.full():
            yield
        if depth >= max_depth or not res.data:
            continue
        inner = lineage + [{"byte_offset": offset, "artifact_class": cls, "md5": label}]
        data = res.data
        if emit_layers:
            for ds, text, cs, ce in pieces(data, layer_piece):
                out.add(r, kind="layer", lineage=inner, data_start=ds, text=text, own_start=cs, own_end=ce)
                if out.full():
                    yield
        children = codecs.signature_positions(data, 0, len(data), classes)
        stack.extend((None, data, pos, ccls, inner) for pos, ccls in reversed(children))


def walk_buffers(
    buffers: DataFrame,
    key_names: list[str],
    classes: tuple[str, ...] = ("email", "gzip", "zip"),
    max_depth: int = DEFAULT_MAX_DEPTH,
    budget: int = codecs.DEFAULT_BUDGET,
    known=None,
    emit_layers: bool = True,
    emit_empty: bool = False,
    with_hits: bool = False,
    emit_payloads: bool = False,
    overlap: int = 0,
    whole_lines: bool = False,
    emit_known: bool = False,
) -> DataFrame:
    """Run the walker over buffer rows (see module docstring for the columns).

    With ``emit_payloads`` a successful container row carries its inflated bytes
    in ``text``. A piece of a layer carries at least ``overlap`` bytes past its end, and
    with ``whole_lines`` all up to the next control byte. With ``emit_known`` a container
    that is dropped for its digest gives a row of kind ``known``.
    """
    prepare(buffers.sparkSession)
    key_fields = [buffers.schema[k] for k in key_names]
    schema = walk_schema(key_fields, with_hits)
    fn = make_walker(key_names, schema, tuple(classes), max_depth, budget, known,
                     emit_layers, emit_empty, with_hits, emit_payloads=emit_payloads, pieces=partial(_layer_pieces, overlap=max(TAIL, overlap), whole_lines=whole_lines), emit_known=emit_known)
    cols = key_names + ["data_start", "text", "own_start", "own_end", "more_after"] + (["hits"] if with_hits else [])
    return buffers.select(*cols).mapInArrow(fn, schema)
