"""Chat formatting as a prefix tree: initial turns that conversations share are stored once.

Conversations are sorted by the digests of their turns, which is the depth-first order of
the tree. Each turn that the conversation before did not share becomes a node with its
token ids, the position of its first token in the conversation, and the stretches of the
token stream that hold its ancestors, which are all that it may attend to besides itself.
The stream is cut into shards; a shard repeats the few ancestors that it needs.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import prepare

VOCABULARY = "byte_bpe_50k.json"
TRAINED_ROLE = "assistant"
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_NODE = {
    "shard": pa.int64(), "place": pa.int64(), "depth": pa.int64(), "conv_id": pa.int64(), "tokens": pa.list_(pa.int32()),
    "text_start": pa.int64(), "text_end": pa.int64(), "trained": pa.bool_(), "position": pa.int64(), "attends": pa.list_(_SPAN),
}
_NODE_SQL = (
    "shard long, place long, depth long, conv_id long, tokens array<int>, text_start long, text_end long, "
    "trained boolean, position long, attends array<struct<start: long, end: long>>"
)
_BATCH = 512

# Strings that this template or another common one reads as control.
_CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])(\\*)\\(\||/?s>|/?INST\])")


def escape(text: str) -> str:
    """Breaks control strings with a backslash after their first character."""
    return _CONTROL.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


_HEAD, _HEAD_END, _TURN_END = "<|", "|>\n", "<|end|>\n"


def _tokenizer(source: Broadcast) -> Tokenizer:
    tokenizer = Tokenizer.from_str(source.value)
    tokenizer.encode_special_tokens = True
    return tokenizer


def _source(spark: SparkSession, path: str | None) -> Broadcast:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return prepare(spark).sparkContext.broadcast(file.read())


def _batch(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], list(kinds))


def chat_tree(conversations: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Nodes of the tree, and a row with ``conv_id`` after the last node of each conversation.

    The table has ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by ``turn``, nulls
    first, then by role and text; repeated rows are turns of their own. Null roles and texts
    are empty. One conversation is held in memory at a time.
    """
    source = _source(conversations.sparkSession, vocabulary_path)
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    digest = lambda t: F.md5(F.concat(F.octet_length(t["role"]).cast("string"), F.lit(" "), t["role"], t["text"]))
    keyed = whole.select("conv_id", F.transform("turns", digest).alias("keys"), "turns.role", "turns.text")
    ordered = keyed.withColumn("path", F.concat_ws("", "keys")).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, shard = _tokenizer(source), TaskContext.get().partitionId()
        encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        path, stream, place, rows = [], 0, 0, []  # path: (key, start, end, position after) of each open node
        for batch in batches:
            for conv, keys, roles, texts in zip(*(batch[c].to_pylist() for c in ("conv_id", "keys", "role", "text"))):
                shared = 0
                while shared < min(len(path), len(keys)) and path[shared][0] == keys[shared]:
                    shared += 1
                del path[shared:]
                for depth in range(shared, len(keys)):
                    head, text = encode(_HEAD + escape(roles[depth]) + _HEAD_END), encode(escape(texts[depth]))
                    tokens = head + text + encode(_TURN_END)
                    position = path[-1][3] if path else 0
                    above = [{"start": p[1], "end": p[2]} for p in path]
                    rows.append((shard, place, depth, None, tokens, len(head), len(head) + len(text), roles[depth] == TRAINED_ROLE, position, above))
                    path.append((keys[depth], stream, stream + len(tokens), position + len(tokens)))
                    stream, place = stream + len(tokens), place + 1
                rows.append((shard, place, len(keys), conv, None, None, None, None, None, None))
                place += 1
                if len(rows) >= _BATCH:
                    yield _batch(rows, _NODE)
                    rows = []
        if rows:
            yield _batch(rows, _NODE)

    return ordered.select("conv_id", "keys", "role", "text").mapInArrow(build, _NODE_SQL)


def read_chat_tree(nodes: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """What each conversation says, decoded from the token ids of a stored tree.

    ``turns_sha256`` covers role and text of each turn, both followed by a line end;
    ``loss_chars`` and ``loss_sha256`` cover the texts that the model is trained on.
    """
    source = _source(nodes.sparkSession, vocabulary_path)
    kinds = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, shard = _tokenizer(source), None
        decode = lambda ids: tokenizer.decode(ids, skip_special_tokens=False)
        states = [(sha256(), sha256(), 0, 0)]  # after each open node: turns, trained texts, their characters, all characters
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    shard, states = row["shard"], states[:1]
                turns, loss, loss_chars, chars = states[row["depth"]]
                if row["conv_id"] is not None:
                    rows.append((row["conv_id"], row["depth"], turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                    continue
                ids, start, end = row["tokens"], row["text_start"], row["text_end"]
                head, body, tail = decode(ids[:start]), decode(ids[start:end]), decode(ids[end:])
                role, text = unescape(head[len(_HEAD) : -len(_HEAD_END)]), unescape(body)
                turns, loss = turns.copy(), loss.copy()
                turns.update(f"{role}\n{text}\n".encode())
                if row["trained"]:
                    loss.update(text.encode())
                    loss_chars += len(text)
                states[row["depth"] + 1 :] = [(turns, loss, loss_chars, chars + len(head) + len(body) + len(tail))]
            if rows:
                yield _batch(rows, kinds)

    ordered = nodes.select("shard", "place", "depth", "conv_id", "tokens", "text_start", "text_end", "trained").repartition("shard").sortWithinPartitions("shard", "place")
    return ordered.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
