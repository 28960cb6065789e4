"""Format conversations as training texts with a loss mask over what the assistant says.

A conversation becomes one text in which marks lead every turn. It is encoded once, as a whole, so its
tokens are those that a model sees later. The tokens' lengths give their places in the text; both tokens
and turns are sorted, so a binary search finds the tokens that overlap an assistant's words. Marks are
tokens of their own, hence no token reaches across a turn's border and the mask fits exactly.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import add_columns

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The word pattern can't match a longer run of white space, so such a run is encoded in pieces.
LONGEST_SPACE = 100_000


@dataclass(frozen=True)
class ChatTemplate:
    """Marks before a turn's role, before its text and after it, and other strings that texts must not bring in.

    Inside roles and texts, such a control string gets a backslash after its first character. One that
    already has backslashes there gets one more, so taking one away always gives the original.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    others: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
    answering_role: str = "assistant"

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.turn, self.text, self.end

    def _inside_controls(self, backslashes: str) -> re.Pattern:
        controls = (*self.marks, *self.others)
        if len(set(self.marks)) < 3 or any(len(c) < 2 or c[0] == "\\" or c[1] == "\\" or set(c[1:]) & {x[0] for x in controls} for c in controls):
            raise ValueError("control strings must differ, and none may hold the first character of another further on")
        return re.compile("|".join(f"(?<={re.escape(c[0])}){backslashes}(?={re.escape(c[1:])})" for c in controls))

    def escaper(self) -> Callable[[str], str]:
        pattern = self._inside_controls(r"\\*")
        return lambda text: pattern.sub(lambda m: m[0] + "\\", text)

    def unescaper(self) -> Callable[[str], str]:
        pattern = self._inside_controls(r"\\+")
        return lambda text: pattern.sub(lambda m: m[0][1:], text)


TEMPLATE = ChatTemplate()


def read_vocabulary(folder: str | None = None, file: str = VOCABULARY) -> dict[bytes, int]:
    """Tokens and their ranks from a vocabulary file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _encoding(ranks: dict[bytes, int], template: ChatTemplate) -> tiktoken.Encoding:
    marks = {mark: max(ranks.values()) + 1 + k for k, mark in enumerate(template.marks)}
    return tiktoken.Encoding("chat", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=marks)


def _encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    cuts = [0, len(text)]
    if len(text) > LONGEST_SPACE:
        cuts[1:1] = [at for run in re.finditer(r"\s+", text) for at in range(run.start() + LONGEST_SPACE, run.end(), LONGEST_SPACE)]
    pieces = [encoding.encode_to_numpy(text[a:b], allowed_special="all") for a, b in zip(cuts, cuts[1:])]
    return np.concatenate(pieces).astype(np.int32)


def overlapping_tokens(token_ends: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True for each token that overlaps one of the sorted spans; tokens follow each other without gaps."""
    token_starts = np.concatenate(([0], token_ends[:-1]))
    change = np.zeros(len(token_ends) + 1, np.int64)
    np.add.at(change, np.searchsorted(token_ends, starts, "right"), 1)
    np.add.at(change, np.searchsorted(token_starts, ends, "left"), -1)
    return np.cumsum(change[:-1]) > 0


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    at = np.concatenate(([0], np.cumsum([len(v) for v in values], dtype=np.int64))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(values) if values else [], kind))


def _formatter(ranks: dict[bytes, int], template: ChatTemplate):
    """A function of a batch of whole conversations that renders and encodes each."""
    encoding, escape = _encoding(ranks, template), template.escaper()
    lengths = np.zeros(encoding.max_token_value + 1, np.int64)
    for token, rank in (*ranks.items(), *((m.encode(), encoding.encode_single_token(m)) for m in template.marks)):
        lengths[rank] = len(token)

    def format_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        texts, tokens, masks = [], [], []
        for turns in batch.column("turns"):
            parts, starts, ends, at = [], [], [], 0
            for turn in turns.as_py():
                role, text = turn["role"] or "", escape(turn["text"] or "")
                head = f"{template.turn}{escape(role)}{template.text}"
                first = at + len(head.encode())
                last = first + len(text.encode())
                if role == template.answering_role:
                    starts.append(first)
                    ends.append(last)
                parts += head, text, template.end
                at = last + len(template.end.encode())
            texts.append("".join(parts))
            tokens.append(_encode(encoding, texts[-1]))
            masks.append(overlapping_tokens(np.cumsum(lengths[tokens[-1]]), np.array(starts, np.int64), np.array(ends, np.int64)))
        return [pa.array(texts, pa.string()), _lists(tokens, pa.int32()), _lists(masks, pa.bool_())]

    return format_batch


def format_conversations(turns: DataFrame, template: ChatTemplate = TEMPLATE, vocabulary: dict[bytes, int] | None = None) -> DataFrame:
    """One row per ``conv_id`` with its ``formatted`` text, ``token_ids`` and ``loss_mask`` (true under the loss).

    A conversation's rows are ordered by ``turn``, null first, then by role and text; repeated rows stay. A
    null role or text counts as empty, and rows without ``conv_id`` form one conversation. Other columns
    are left out. A conversation is one training text, so it must fit into one row.
    """
    ranks = turns.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return add_columns(
        whole, lambda: _formatter(ranks.value, template), "formatted string, token_ids array<int>, loss_mask array<boolean>", drop=("turns",)
    )


def _reader(ranks: dict[bytes, int], template: ChatTemplate):
    encoding, unescape = _encoding(ranks, template), template.unescaper()
    turn = re.compile(f"{re.escape(template.turn)}(.*?){re.escape(template.text)}(.*?){re.escape(template.end)}", re.DOTALL)

    def read(batch: pa.RecordBatch) -> list[pa.Array]:
        turns = [[{"role": unescape(r), "text": unescape(t)} for r, t in turn.findall(x)] for x in batch.column("formatted").to_pylist()]
        learnt = []
        for ids, mask in zip(batch.column("token_ids"), batch.column("loss_mask")):
            ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
            learnt.append([unescape(encoding.decode_bytes(ids[a:b].tolist()).decode()) for a, b in edges])
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return [pa.array(turns, kind), pa.array(learnt, pa.list_(pa.string()))]

    return read


def read_conversations(formatted: DataFrame, template: ChatTemplate = TEMPLATE, vocabulary: dict[bytes, int] | None = None) -> DataFrame:
    """``formatted`` with the ``turns`` read from its text and the ``learnt_texts`` decoded from the tokens under the loss mask."""
    ranks = formatted.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())
    return add_columns(formatted, lambda: _reader(ranks.value, template), "turns array<struct<role:string,text:string>>, learnt_texts array<string>")
