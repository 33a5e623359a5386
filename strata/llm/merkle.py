"""Document fingerprints that test equality at the root and locate edits in the branches.

A text is a tree: sections end at blank lines, paragraphs at line ends, and clauses at
punctuation. Every part of the text is in one clause, so nothing is normalized away. A
clause is hashed, and each node above hashes the digests below it. The fingerprint is the
whole tree: the root digest and the first bytes of every digest below it.
"""

from __future__ import annotations

import re
from base64 import b64encode
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..session import prepare

_CLAUSE = re.compile(r"[^.,;:!?]+[.,;:!?]*|[.,;:!?]+")
_MARK, _NODE = 4, 8


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=15).digest()


def _short(digest: bytes, size: int) -> str:
    return b64encode(digest[:size], b"_~").decode()


def fingerprint(text: str | None) -> str:
    """``root/section/section``; a section is its digest and its paragraphs, joined by ``-``.

    A paragraph is eight characters of its own digest and four for each clause. A null text has
    the fingerprint of an empty one. Work and length grow in proportion to the text.
    """
    sections, branches = [], []
    for section in (text or "").split("\n\n"):
        nodes, lines = [], []
        for line in section.split("\n"):
            leaves = [_digest(c.encode("utf-8", "surrogatepass")) for c in _CLAUSE.findall(line)]
            nodes.append(_digest(b"".join(leaves)))
            lines.append(_short(nodes[-1], 6) + "".join([_short(leaf, 3) for leaf in leaves]))
        sections.append(_digest(b"".join(nodes)))
        branches.append("-".join([_short(sections[-1], 6), *lines]))
    return "/".join([_digest(b"".join(sections)).hex(), *branches])


def _tree(mark: str) -> list[tuple[str, list[str]]]:
    """(digest, paragraphs) of each section."""
    parts = [section.split("-") for section in mark.split("/")[1:]]
    return [(part[0], part[1:]) for part in parts]


def _clauses(mark: str) -> Counter:
    return Counter([line[i : i + _MARK] for _, lines in _tree(mark) for line in lines for i in range(_NODE, len(line), _MARK)])


def likeness(a: str, b: str) -> float:
    """Clauses that two fingerprints share, over those of the longer; 1 for equal roots."""
    if a.partition("/")[0] == b.partition("/")[0]:
        return 1.0
    mine, theirs = _clauses(a), _clauses(b)
    longer = max(mine.total(), theirs.total())
    return (mine & theirs).total() / longer if longer else 0.0


def edited_paragraphs(old: str, new: str) -> list[tuple[int, int]]:
    """(section, paragraph) of ``new``, counted from 0, that ``old`` does not have.

    Only sections with a digest of their own are entered. Moved text is not edited; of
    repeated paragraphs the last ones count as new.
    """
    if old.partition("/")[0] == new.partition("/")[0]:
        return []
    before, after = _tree(old), _tree(new)
    kept = Counter([digest for digest, _ in before])
    changed = []
    for i, (digest, lines) in enumerate(after):
        if kept[digest]:
            kept[digest] -= 1
        else:
            changed.append((i, lines))
    spare = Counter()
    for digest, lines in before:
        if kept[digest]:
            kept[digest] -= 1
            spare.update(lines)
    found = []
    for i, lines in changed:
        for k, line in enumerate(lines):
            if spare[line]:
                spare[line] -= 1
            else:
                found.append((i, k))
    return found


def compare_versions(table: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Fingerprints of a text column and of other versions of it, and how alike they are.

    Adds ``<column>_fingerprint`` for every column named, and ``<column>_likeness`` and
    ``<column>_edited`` (the paragraphs that ``text`` lacks, as ``section:paragraph``) for
    every one in ``others``. They replace columns that have such a name already. The text
    columns themselves are left out. A null text counts as an
    empty one; an empty table gives no rows.
    """
    prepare(table.sparkSession)
    columns = [text, *others]
    added = [T.StructField(f"{c}_fingerprint", T.StringType()) for c in columns]
    for c in others:
        added += [T.StructField(f"{c}_likeness", T.DoubleType()), T.StructField(f"{c}_edited", T.ArrayType(T.StringType()))]
    taken = {*columns, *(f.name for f in added)}
    kept = [f for f in table.schema.fields if f.name not in taken]
    schema = T.StructType(kept + added)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(schema)
        for batch in batches:
            marks = {c: [fingerprint(t) for t in batch[c].to_pylist()] for c in columns}
            values = [batch[f.name] for f in kept] + [marks[c] for c in columns]
            for c in others:
                pairs = list(zip(marks[text], marks[c]))
                values.append([likeness(*p) for p in pairs])
                values.append([[f"{i}:{k}" for i, k in edited_paragraphs(*p)] for p in pairs])
            arrays = [v.cast(f.type) if isinstance(v, pa.Array) else pa.array(v, f.type) for v, f in zip(values, target)]
            yield pa.RecordBatch.from_arrays(arrays, schema=target)

    return table.mapInArrow(compare, schema)
