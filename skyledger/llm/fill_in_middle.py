"""Fill-in-the-middle training texts: a text is cut in three and its middle part moves to the end.

A model that reads the moved text left to right learns to fill a gap from both of its sides. The
prefix, suffix and middle are each led by a mark. Two orders exist: ``psm`` puts the prefix first and
``spm`` the suffix; a text may also stay ``plain``.

Words and marks are found in all texts of an Arrow batch at once, as one row of bytes. The moved texts
are then joined from slices of that row, and so are the texts restored from them: no byte is looked at
to move it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from .text import add_columns

SEED = 42
MOVED_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
MARK_LETTERS = b"PSM"
MARK_BYTES = 3
# Words are looked for in this many bytes at a time, which fit a processor's cache, however long a text is.
WINDOW = 1 << 18


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one row of bytes, and the bounds of the texts in it; null is empty."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]], at - at[0]


def _texts(data: bytes, at: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)]).cast(pa.string())


def _token_ends(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where tokens end: a word with the white space before it, or white space that ends a text."""
    text_ends, found = at[1:][np.diff(at) > 0] - 1, [np.zeros(0, np.int64)]
    for lo in range(0, len(data), WINDOW):
        # One byte more than the window shows whether its last word goes on.
        seen = data[lo : lo + WINDOW + 1]
        word = (seen != 32) & (seen - np.uint8(9) > 4)
        end = np.zeros(min(WINDOW, len(data) - lo), bool)
        end[: len(word) - 1] = word[:-1] & ~word[1:]
        first, last = np.searchsorted(text_ends, (lo, lo + WINDOW))
        end[text_ends[first:last] - lo] = True
        found.append(np.flatnonzero(end) + lo + 1)
    return np.concatenate(found)


def _marks(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all marks and the texts they stand in."""
    found = np.flatnonzero(data[:-2] == ord("<")) if len(data) > 2 else np.zeros(0, np.int64)
    found = found[(data[found + 2] == ord(">")) & np.isin(data[found + 1], np.frombuffer(MARK_LETTERS, np.uint8))]
    text = np.searchsorted(at, found, "right") - 1
    inside = found + MARK_BYTES <= at[text + 1]
    return found[inside], text[inside]


def _mover(seed: int, moved_percent: int, suffix_first_percent: int):
    """A function of a batch that cuts its texts and moves their parts."""

    def move(batch: pa.RecordBatch) -> list[pa.Array]:
        data, at = _joined(batch.column("text"))
        ids = ["" if i is None else i for i in batch.column("doc_id").to_pylist()]
        digests = b"".join(hashlib.sha256(f"{seed}:{i}".encode()).digest() for i in ids)
        draws = np.frombuffer(digests, ">u4").reshape(-1, 8)[:, :4].astype(np.int64)

        start, stop, ends = at[:-1], at[1:], _token_ends(data, at)
        before = np.searchsorted(ends, start, "right")
        n = np.searchsorted(ends, stop, "right") - before
        ends = np.append(ends, 0)
        cut = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
        first, second = (np.where(units > 0, ends[before + units - 1], start) for units in cut.T)

        plain = (start == stop) | (draws[:, 2] % 100 >= moved_percent)
        plain[_marks(data, at)[1]] = True
        suffix_first = ~plain & (draws[:, 3] % 100 < suffix_first_percent)
        form = np.where(plain, "plain", np.where(suffix_first, "spm", "psm")).tolist()
        view, pieces = memoryview(data), []
        for kind, a, b, c, d in zip(form, start.tolist(), first.tolist(), second.tolist(), stop.tolist()):
            if kind == "plain":
                pieces.append(view[a:d])
            elif kind == "spm":
                pieces += b"<S>", view[c:d], b"<P>", view[a:b], b"<M>", view[b:c]
            else:
                pieces += b"<P>", view[a:b], b"<S>", view[c:d], b"<M>", view[b:c]
        out_at = np.concatenate(([0], np.cumsum(stop - start + np.where(plain, 0, 3 * MARK_BYTES))))

        later_bytes = np.flatnonzero(data.view(np.int8) < -64)
        characters = lambda a, b: pa.array(b - a - np.searchsorted(later_bytes, b) + np.searchsorted(later_bytes, a), mask=plain)
        return [
            _texts(b"".join(pieces), out_at), pa.array(form, pa.string()), pa.array(n, pa.int64()), characters(start, first), characters(first, second),
        ]

    return move


def move_middles(
    docs: DataFrame, seed: int = SEED, moved_percent: int = MOVED_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """``docs`` with ``moved_text``, its ``form``, ``n_tokens``, ``prefix_chars`` and ``middle_chars``.

    Some ``moved_percent`` of the texts are moved, of these ``suffix_first_percent`` with the suffix
    first. A text's cuts and form depend on the seed and its ``doc_id`` only, so reruns and repeated
    rows agree. Empty texts and texts that hold a mark themselves stay plain, with null lengths. A null
    text counts as empty and a null ``doc_id`` as an empty one. Input columns with the new names are replaced.
    Columns in ``drop`` are left out, such as the original texts when only the moved ones are needed.
    """
    return add_columns(
        docs, lambda: _mover(seed, moved_percent, suffix_first_percent),
        "moved_text string, form string, n_tokens long, prefix_chars long, middle_chars long", drop,
    )


def _restore(batch: pa.RecordBatch) -> list[pa.Array]:
    data, at = _joined(batch.column("moved_text"))
    begin, end = at[:-1], at[1:]
    form = np.array(batch.column("form").to_pylist(), object)
    moved = (form == "psm") | (form == "spm")
    places, text = _marks(data, at)
    places, text = places[moved[text]], text[moved[text]]
    if not np.array_equal(np.bincount(text, minlength=len(begin)), 3 * moved):
        raise ValueError("a moved text must hold exactly three marks")
    view, pieces, marks = memoryview(data), [], iter(places.tolist())
    for kind, a, d in zip(form, begin.tolist(), end.tolist()):
        if kind not in ("psm", "spm"):
            pieces.append(view[a:d])
            continue
        one, two, three = next(marks), next(marks), next(marks)
        first, second = view[one + MARK_BYTES : two], view[two + MARK_BYTES : three]
        prefix, suffix = (second, first) if kind == "spm" else (first, second)
        pieces += prefix, view[three + MARK_BYTES : d], suffix
    restored_at = np.concatenate(([0], np.cumsum(end - begin - np.where(moved, 3 * MARK_BYTES, 0))))
    return [_texts(b"".join(pieces), restored_at)]


def restore_texts(moved: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """``moved`` without ``drop``, with ``restored_text``, the original text rebuilt from ``moved_text`` and ``form`` alone."""
    return add_columns(moved, lambda: _restore, "restored_text string", drop)
