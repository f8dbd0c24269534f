"""Conversations as token ids with a loss mask.

Every segment (a role, a text) is encoded by itself and the ids that mark
turns are spliced in between, so no text can turn into a mark. Ids of marks
lie beyond the vocabulary. Texts that spell a mark are escaped as well, so
the rendered conversation can be read back too.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.words import text_batches

#: How the vocabulary's tokenizer splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARKS = {"<|im_start|>": 50257, "<|im_sep|>": 50258, "<|im_end|>": 50259}
TURN_START, ROLE_END, TURN_END = MARKS.values()


def load_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, and one more where some are already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def assemble(turns: list[tuple[str, str]], encoding: tiktoken.Encoding,
             trained_role: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all turns, their loss mask and where each turn starts (and the last ends).

    The mask is 1 on the texts of ``trained_role``: +1 where such a text
    begins and -1 where it ends, summed up.
    """
    ids, starts, begins, ends = [], [0], [], []
    for role, text in turns:
        ids += [TURN_START, *encoding.encode_ordinary(escape(role)), ROLE_END]
        if role == trained_role:
            begins.append(len(ids))
        ids += encoding.encode_ordinary(escape(text))
        if role == trained_role:
            ends.append(len(ids))
        ids.append(TURN_END)
        starts.append(len(ids))
    steps = np.zeros(len(ids) + 1, np.int32)
    np.add.at(steps, begins, 1)
    np.subtract.at(steps, ends, 1)
    return np.array(ids, np.int32), np.cumsum(steps)[:-1].astype(np.int8), np.array(starts, np.int32)


def format_conversations(conversations: DataFrame, vocabulary_path: str, trained_role: str = "assistant") -> DataFrame:
    """One row per turn: conv_id, turn, token_ids and loss_mask.

    A conversation's ids are those of its turns in the order of turn, then
    role, then text. Null roles and texts are empty; a null turn comes
    first; repeated rows stay. Other columns are left out.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary_path)
        for batch in text_batches(batches, "text", 8 << 20):
            turns = list(zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()))
            ids, mask, starts = assemble(turns, encoding, trained_role)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), batch.column("__tie"),
                 pa.ListArray.from_arrays(starts, ids), pa.ListArray.from_arrays(starts, mask)],
                ["conv_id", "turn", "tie", "token_ids", "loss_mask"])

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"),
        F.concat(role, F.lit("\n"), F.substring(text, 1, 64), F.sha2(text, 256)).alias("__tie"),
    ).mapInArrow(encode, "conv_id long, turn long, tie string, token_ids array<int>, loss_mask array<byte>")


class ConversationReader:
    """Reads a conversation's texts back from its ids, turn by turn, keeping only digests."""

    names = {number: mark for mark, number in MARKS.items()}

    def __init__(self, conv_id: int, encoding: tiktoken.Encoding):
        self.conv_id, self.encoding = conv_id, encoding
        self.turns, self.all_text = 0, sha256()
        self.loss_chars, self.loss_text, self.formatted_chars = 0, sha256(), 0

    def text(self, ids: np.ndarray) -> str:
        return self.encoding.decode_bytes(ids.tolist()).decode()

    def add(self, ids: np.ndarray, mask: np.ndarray) -> None:
        role_end = int(np.argmax(ids == ROLE_END))
        role, text = self.text(ids[1:role_end]), self.text(ids[role_end + 1:-1])
        self.turns += 1
        self.all_text.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
        trained = unescape(self.text(ids[mask == 1]))
        self.loss_chars += len(trained)
        self.loss_text.update(trained.encode())
        self.formatted_chars += len(role) + len(text) + sum(len(self.names[x]) for x in ids[[0, role_end, -1]].tolist())

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all_text.hexdigest(), self.loss_chars, self.loss_text.hexdigest(),
                self.formatted_chars)


def read_back(formatted: DataFrame, vocabulary_path: str) -> DataFrame:
    """Digests of each conversation's texts as its token ids and mask give them.

    Turns stream through in order, so a conversation of any length needs
    the memory of one batch.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], columns)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, reader = load_encoding(vocabulary_path), None
        for batch in batches:
            done = []
            ids, mask = batch.column("token_ids"), batch.column("loss_mask")
            starts = ids.offsets.to_numpy()
            ids, mask = ids.values.to_numpy(), mask.values.to_numpy()
            for i, conv_id in enumerate(batch.column("conv_id").to_pylist()):
                if reader is None or reader.conv_id != conv_id:
                    if reader:
                        done.append(reader.row())
                    reader = ConversationReader(conv_id, encoding)
                turn = slice(starts[i], starts[i + 1])
                reader.add(ids[turn], mask[turn])
            if done:
                yield table(done)
        if reader:
            yield table([reader.row()])

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "tie")
            .mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                              "loss_sha256 string, formatted_chars long"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and summarise what the formatted ids and masks hold."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return read_back(format_conversations(conversations, path), path)
