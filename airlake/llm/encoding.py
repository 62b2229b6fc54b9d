"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class IdStore:
    """Runs of ids under numbered slots. Slot 0 is an empty run."""

    def __init__(self) -> None:
        self.slots = 1
        self._ids = np.empty(1 << 20, np.uint32)
        self._ends = np.zeros(1 << 18, np.int64)  # slot k holds ids[ends[k - 1]:ends[k]]

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> int:
        """Store runs of ``sizes`` that follow each other in ``ids``; the first one's slot."""
        first, start = self.slots, self._ends[self.slots - 1]
        while start + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.empty_like(self._ids)])
        while first + len(sizes) > len(self._ends):
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
        self._ids[start : start + len(ids)] = ids
        self._ends[first : first + len(sizes)] = start + np.cumsum(sizes)
        self.slots += len(sizes)
        return first

    def gather(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs of ``slots`` one after the other, and each one's size."""
        begin = np.where(slots > 0, self._ends[slots - 1], 0)
        sizes = np.where(slots > 0, self._ends[slots] - begin, 0)
        at = np.cumsum(sizes)
        return self._ids[np.repeat(begin - at + sizes, sizes) + np.arange(at[-1] if len(at) else 0)], sizes


class TextEncoder:
    """Ids of texts under a BPE tokenizer file, without added special tokens.

    BPE merges never cross from a word into the space after it, so the ids of
    a text are those of its space-led pieces in a row. Only pieces not met
    before go through the tokenizer. A text in which white space meets white
    space is encoded in one go, because there the tokenizer's rules look
    beyond a single piece. Strings of special tokens get their special ids, as
    the library gives them.
    """

    def __init__(self, path: str, most_slots: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._most = most_slots
        # Lines of one word each come back divided by this id, or else by tokens that end words.
        self._newline = self._ids_of(["\n"])[0]
        self._ends_word = np.array([p.endswith("</w>") for p in self.pieces_of_vocabulary()])
        self._clear()

    def _clear(self) -> None:
        self._store = IdStore()
        # Slots of words after a space, of other pieces there, of first pieces and of parts; -1 for what can't stand alone.
        self._words: dict[str, int] = {}
        self._later: dict[str, int] = {}
        self._first: dict[str, int] = {}
        self._parts: dict[str, int] = {}

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _add_each(self, texts: list[str]) -> int:
        """Store the ids of each text."""
        ids = [np.array(i, np.uint32) for at in range(0, len(texts), 4096) for i in self._ids_of(texts[at : at + 4096])]
        return self._store.add(np.concatenate([np.zeros(0, np.uint32), *ids]), np.array([len(i) for i in ids], np.int64))

    def _add_words(self, words: list[str]) -> int:
        """Store the ids of words of letters only; many at once are much cheaper than one by one."""
        first = self._store.slots
        for at in range(0, len(words), 256):
            some = words[at : at + 256]
            ids = np.array(self._ids_of(["\n".join([*some, ""])])[0], np.uint32)
            last = ids == self._newline[0] if self._newline else self._ends_word[ids]
            ends = np.flatnonzero(last) + 1
            if len(ends) != len(some) or ends[-1] != len(ids):
                self._add_each(some)
            elif self._newline:
                self._store.add(ids[~last], np.diff(ends, prepend=0) - 1)
            else:
                self._store.add(ids, np.diff(ends, prepend=0))
        return first

    def _add_pieces(self, pieces: list[str]) -> int:
        """Store the ids of pieces, put together from words, punctuation and line ends where that is all they hold."""
        parts, counts = [], []
        for piece in pieces:
            own = []
            for k, line in enumerate(piece.split("\n")):
                word = line.rstrip(string.punctuation)
                if not word[word[:1] == " " :].isalpha():
                    own = [piece]
                    break
                own += ["\n"] * (k > 0) + [word] + [line[len(word) :]] * (len(line) > len(word))
            parts += own
            counts.append(len(own))
        known = self._parts
        new = [p for p in dict.fromkeys(parts) if p not in known]
        words = [p for p in new if p[p[:1] == " " :].isalpha()]
        others = [p for p in new if not p[p[:1] == " " :].isalpha()]
        for some, add in ((words, self._add_words), (others, self._add_each)):
            slot = add(some)
            known.update(zip(some, range(slot, slot + len(some)), strict=True))
        ids, sizes = self._store.gather(np.fromiter((known[p] for p in parts), np.int64, len(parts)))
        starts = np.cumsum(counts) - counts
        return self._store.add(ids, np.add.reduceat(sizes, starts) if len(starts) else sizes)

    def _lookup(self, known: dict[str, int], pieces: list[str], lead: str) -> np.ndarray:
        """The slot of each piece; -1 where white space at its edge may meet more."""
        new = dict.fromkeys(p for p in pieces if p not in known)
        meets = [p for p in new if p[-1:].isspace() or lead and (not p or p[0].isspace())]
        known.update(dict.fromkeys(meets, -1))
        alone = [p for p in new if p not in known]
        slot = self._add_pieces([lead + p for p in alone])
        known.update(zip(alone, range(slot, slot + len(alone)), strict=True))
        return np.fromiter((known[p] for p in pieces), np.int64, len(pieces))

    def _piece_slots(self, pieces: pa.StringArray) -> np.ndarray:
        """Two slots for each different piece after a space: its word and one mark behind it, or all of it and nothing."""
        heads = pc.utf8_rtrim(pieces, characters=string.punctuation)
        marks = pc.subtract(pc.utf8_length(pieces), pc.utf8_length(heads)).to_numpy()
        plain = pc.utf8_is_alpha(heads).to_numpy(zero_copy_only=False) & (marks <= 1)
        slots = np.zeros((len(pieces), 2), np.int64)
        words = heads.filter(pa.array(plain)).dictionary_encode()
        names, known = words.dictionary.to_pylist(), self._words
        new = [w for w in names if w not in known]
        slot = self._add_words([" " + w for w in new])
        known.update(zip(new, range(slot, slot + len(new)), strict=True))
        slots[plain, 0] = np.fromiter(map(known.__getitem__, names), np.int64, len(names))[words.indices.to_numpy()]
        marked = plain & (marks == 1)
        last = pc.utf8_slice_codeunits(pieces.filter(pa.array(marked)), -1).dictionary_encode()
        slots[marked, 1] = self._lookup(self._first, last.dictionary.to_pylist(), "")[last.indices.to_numpy()]
        slots[~plain, 0] = self._lookup(self._later, pieces.filter(pa.array(~plain)).to_pylist(), " ")
        return slots

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each text; null counts as empty."""
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if self._store.slots > self._most:
            self._clear()
        texts = pc.fill_null(texts, "")
        split = pc.split_pattern(texts, " ")
        starts = split.offsets.to_numpy()[:-1].astype(np.int64)
        starts -= starts[0]
        pieces = split.flatten().dictionary_encode()
        codes = pieces.indices.to_numpy().astype(np.int64)
        of_piece = self._piece_slots(pieces.dictionary)
        first = self._lookup(self._first, pieces.dictionary.take(pa.array(codes[starts])).to_pylist(), "")
        alone = np.where(of_piece[:, 0] < 0, -1, 0)[codes]
        alone[starts] = np.minimum(first, 0)
        whole = np.flatnonzero(np.minimum.reduceat(alone, starts) < 0)
        # The different runs of this call: pieces after a space, then one per text for how it begins.
        runs = np.concatenate([of_piece, np.stack([first, np.zeros_like(first)], 1)])
        codes[starts] = len(of_piece) + np.arange(len(starts))
        if len(whole):
            ends, one = np.append(starts[1:], len(codes)), self._add_each([texts[int(i)].as_py() for i in whole])
            nothing = len(runs)
            runs = np.concatenate([runs, [[0, 0]]])
            for k, i in enumerate(whole):
                codes[starts[i] + 1 : ends[i]] = nothing
                runs[codes[starts[i]]] = one + k, 0
        ids, sizes = self._store.gather(np.maximum(runs, 0).ravel())
        local = IdStore()
        local.add(ids, sizes.reshape(-1, 2).sum(1))
        flat, sizes = local.gather(codes + 1)
        return flat, np.add.reduceat(sizes, starts)

    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size(with_added_tokens=True)

    def pieces_of_vocabulary(self) -> list[str]:
        """The vocabulary's strings by id."""
        return [self._tokenizer.id_to_token(i) or "" for i in range(self.vocabulary_size())]


def with_end(flat: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text's ids; all ids in a row, and each text's end."""
    ends = np.cumsum(counts + 1)
    out = np.full(int(ends[-1]) if len(ends) else 0, end_id, np.uint32)
    keep = np.ones(len(out), bool)
    keep[ends - 1] = False
    out[keep] = flat
    return out, ends


_encoders: dict[str, TextEncoder] = {}


def encoder_for(path: str) -> TextEncoder:
    """This process's encoder for a tokenizer file, kept from task to task."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
