"""Token ids by the tokenizers library, one call for each distinct word.

Vocabularies that drop white space encode the words around it on their own,
so a text's ids are those of its words in order.  ``encoder`` makes sure of
that before it relies on it, and else encodes whole texts.

New words in plain Latin letters, digits and ASCII symbols are cut by the
vocabulary's own pattern, and the library's model is asked once for each
piece: ``Word``, ``word`` and ``word,`` share one.  All other words pass
through the whole library.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Memory for the words met last, and as much for pieces of words.  When it is full they become the
#: older ones, which are kept until it is full again.
KNOWN_BYTES = 24_000_000
#: What an entry takes besides its two texts: their headers and its place in the table.
ENTRY_BYTES = 180
#: Characters that need no normalizing but lower case, and that all pattern engines class alike.
PLAIN = "[!-~À-ÖØ-öø-ÿ]"


@cache
def _load(path: str) -> tuple[object, dict]:
    """The library's tokenizer and its settings, without the vocabulary."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    return Tokenizer.from_file(path), spec | {"model": {"type": spec["model"].get("type")}}


def id_width(path: str, *others: int) -> int:
    """The bytes that hold any id of a vocabulary, and ``others``: 2 or 4."""
    return 2 if max(_load(path)[0].get_vocab_size(), *others) < 0xFF00 else 4


def _splits_at_space(spec: dict) -> bool:
    """The pre-tokenizer removes white space first, and the normalizer sees no further than a word."""
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [spec.get("pre_tokenizer") or {}]
    norms = (spec.get("normalizer") or {}).get("normalizers") or [spec.get("normalizer") or {}]
    first = steps[0]
    drops = first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert") and first["pattern"].get("Regex", "").endswith(r"[^\s\p{L}\p{N}]+")
    local = all(n.get("type") in ("NFC", "Lowercase") or n.get("type") == "Replace" and n.get("pattern") == {"Regex": "\\s+"} and n.get("content") == " " for n in norms)
    return bool(drops and local and not any(t.get("lstrip") or t.get("rstrip") for t in spec.get("added_tokens", [])))


def _held(entries: dict[bytes, bytes]) -> int:
    return ENTRY_BYTES * len(entries) + sum(map(len, entries)) + sum(map(len, entries.values()))


class _Pieces(dict):
    """Ids of pieces by the library's model, asked once for each."""

    def __init__(self, model: object, byte_level: object, width: int) -> None:
        self.model, self.form = model, "H" if width == 2 else "I"
        #: Stands between the ids of two words; no id is that large.
        self.end = b"\xff" * width
        plain = re.findall(PLAIN, "".join(map(chr, range(256))))
        self.reset()
        self.spelling = str.maketrans({c: byte_level.pre_tokenize_str(c)[0][0] for c in plain})

    def reset(self) -> None:
        self.older = dict(self)
        self.clear()
        self.held = 0
        self["\n"] = self.end

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            found = self.model.tokenize(piece if piece.isascii() else piece.translate(self.spelling))
            ids = struct.pack(f"<{len(found)}{self.form}", *[x.id for x in found])
        self[piece] = ids
        self.held += ENTRY_BYTES + len(piece) + len(ids)
        return ids


def _plain_words(spec: dict, library: object, width: int) -> Callable[[set[bytes]], dict[bytes, bytes]]:
    """A function that finds the ids of those words that consist of plain characters."""
    from tokenizers.pre_tokenizers import ByteLevel

    steps, norms = spec["pre_tokenizer"].get("pretokenizers", []), (spec["normalizer"] or {}).get("normalizers", [])
    spelled = len(steps) == 2 and steps[1]["type"] == "ByteLevel" and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"]
    if not spelled or not any(n["type"] == "Lowercase" for n in norms) or spec["model"]["type"] != "BPE":
        return lambda words: {}
    added = [t["content"] for t in spec["added_tokens"]]
    plain, cut = re.compile(f"^{PLAIN}+$", re.MULTILINE).findall, regex.compile(steps[0]["pattern"]["Regex"] + "|\n").findall
    pieces = _Pieces(library.model, ByteLevel(add_prefix_space=False, use_regex=False), width)

    def find(words: set[bytes]) -> dict[bytes, bytes]:
        if pieces.held > KNOWN_BYTES:
            pieces.reset()
        text = b"\n".join(words).decode()
        some = plain(text)
        if any(t in text for t in added):
            some = [x for x in some if not any(t in x for t in added)]
        text = "\n".join(some)
        ids = b"".join(map(pieces.__getitem__, cut(text.lower())))
        return dict(zip(text.encode().split(b"\n"), ids.split(pieces.end), strict=True))

    return find


def encoder(path: str, width: int = 4) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids as little-endian numbers of ``width`` bytes, without special tokens added.

    What it remembers goes with it, so that idle Python workers hold no memory.
    """
    library, spec = _load(path)
    kind = f"<u{width}"

    def plain(texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, kind).tobytes() for x in library.encode_batch_fast(texts, add_special_tokens=False)]

    if not _splits_at_space(spec):
        return plain

    known: dict[bytes, bytes] = {}
    older: dict[bytes, bytes] = {}
    held = 0
    plain_words = _plain_words(spec, library, width)

    def learn(words: set[bytes]) -> dict[bytes, bytes]:
        found = plain_words(words)
        rest = list(words.difference(found))
        for k in range(0, len(rest), 1000):
            some = rest[k : k + 1000]
            all_ids = library.encode([x.decode() for x in some], is_pretokenized=True, add_special_tokens=False)
            ids, of = np.array(all_ids.ids, kind), np.array(all_ids.word_ids, np.int64)
            at = np.searchsorted(of, np.arange(len(some) + 1))
            found.update((x, ids[a:b].tobytes()) for x, a, b in zip(some, at[:-1], at[1:], strict=True))
        return found

    def by_word(texts: list[str]) -> list[bytes]:
        nonlocal known, older, held
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        every = split.flatten().dictionary_encode()
        # No word holds a line end.  Before or after white space at an end of a text lies an empty word, without ids.
        row = pa.ListArray.from_arrays(pa.array([0, len(every.dictionary)], pa.int32()), every.dictionary)
        words = pc.binary_join(row, "\n").cast(pa.binary())[0].as_py().split(b"\n") if len(every) else []
        ids = list(map(known.get, words))
        missing = {x for x, found in zip(words, ids, strict=True) if found is None}
        new = {x: older[x] for x in missing.intersection(older)}
        new |= learn(missing.difference(new, [b""])) | {b"": b""}
        ids = [new[x] if found is None else found for x, found in zip(words, ids, strict=True)]
        held += _held(new)
        if held > KNOWN_BYTES:
            known, older = dict(zip(words, ids, strict=True)), known
            held = _held(known)
        else:
            known.update(new)
        # Each word's ids are copied from where they stand among those of the distinct words.
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // width
        of = every.indices.to_numpy()
        ends = np.append(0, np.cumsum(size[of]))
        at = np.arange(ends[-1])
        at += np.repeat((np.cumsum(size) - size)[of] - ends[:-1], size[of])
        found = np.frombuffer(b"".join(ids), kind)[at].tobytes()
        cuts = (ends[split.offsets.to_numpy()] * width).tolist()
        return [found[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    return by_word
