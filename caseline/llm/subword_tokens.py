"""Byte-pair encoding of whole texts to token ids, and decoding back.

The usual encoder merges neighbouring symbols again and again. Here each prefix of a word
stores one thing: the last token of that prefix's encoding, which is unique. A token can be it
if it ends the prefix and does not merge across the border with the last token of what comes
before. A suffix automaton over the vocabulary lists the tokens that end at each position, so a
word takes one pass, and the ids follow from the stored tokens back to front.

Vocabularies are tokenizer definition files (JSON) of byte-level byte-pair models with a
word-end mark. The file's own normaliser and word pattern are applied as they stand.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caseline.llm.sketches import Batches
from caseline.llm.word_arrays import BLANKS, byte_slices, mix, ranges, word_strings

AS_IS = np.arange(256, dtype=np.int16)
AS_IS[list(BLANKS)] = -1
"""Chunks are what stands between ASCII white space. No token spans it, so each is encoded by itself."""

WORD_END = 256
"""Added to the last byte of a word; bytes with and without it are different symbols."""

LONG_WORD = 1000
"""Words of more bytes are encoded one at a time: few others have a byte at the same place."""

REMEMBERED = 400_000
"""From this number of remembered chunks on, a task starts afresh."""


class Vocabulary:
    """The tokens of a definition file, with what is needed to encode and to decode."""

    def __init__(self, definition: str):
        rules = json.loads(definition)
        model, added = rules["model"], rules["added_tokens"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or rules["decoder"]:
            raise ValueError("need a byte-pair model with a word-end mark and no decoder of its own")
        if any(a["lstrip"] or a["rstrip"] or a["single_word"] or a["normalized"] for a in added):
            raise ValueError("added tokens must match as they stand")
        split, *rest = rules["pre_tokenizer"]["pretokenizers"]
        if split["type"] != "Split" or [r["type"] for r in rest] != ["ByteLevel"]:
            raise ValueError("words must be split by one pattern, then into bytes")
        words = Tokenizer.from_str(json.dumps({**rules, "added_tokens": [], "pre_tokenizer": split, "model": {**model, "vocab": {}, "merges": []}}))
        self._normalizer, self._splitter = words.normalizer, words.pre_tokenizer
        self._latin_word = regex.compile(split["pattern"]["Regex"])
        # Below U+0250, NFC changes nothing, and lower case and letters are the same for Python as for the file's steps.
        steps = [step["type"] for step in rules["normalizer"]["normalizers"]]
        self._latin_end = "\u0250" if steps == ["NFC", "Replace", "Lowercase"] else ""
        self._added = {a["content"]: a["id"] for a in added}
        self._at_added = re.compile("(" + "|".join(map(re.escape, self._added)) + ")" if added else "(?!)")
        self.texts = {i: t for t, i in (model["vocab"] | self._added).items()}
        self._forget()
        self._build_automaton(self._read_merges(model["vocab"], model["merges"], model["end_of_word_suffix"]))

    def _forget(self) -> None:
        self._chunks, self._ids, self._sizes = pa.array([], pa.large_binary()), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _read_merges(self, ids: dict[str, int], merges: list, mark: str) -> dict[int, tuple[int, ...]]:
        """Keeps when each pair of tokens merges, and returns the symbols of each token that can result."""
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as the character of that code
        letters = dict(zip([*plain, *sorted({*range(256)} - {*plain})], map(chr, [*plain, *range(256, 256 + 68)])))
        symbols = {ids[letter]: (byte,) for byte, letter in letters.items()}
        symbols |= {ids[letter + mark]: (byte + WORD_END,) for byte, letter in letters.items()}
        never, rank = len(merges), {}
        edges = {token: ([(token, never)], [(token, never)]) for token in symbols}
        for time, pair in enumerate(merges):
            left, right = (ids[t] for t in (pair.split(" ") if isinstance(pair, str) else pair))
            token = ids[self.texts[left] + self.texts[right]]
            rank[left, right] = time
            # A token can result only if nothing merges across the border of its two parts before they do.
            across = (rank.get((a, b), never) for a, until in edges[left][1] for b, to in edges[right][0]
                      if rank.get((a, b), never) < until and rank.get((a, b), never) <= to)
            if token not in edges and min(across) == time:
                symbols[token] = symbols[left] + symbols[right]
                edges[token] = tuple([(token, never), (part, time), *edges[part][side][1:]] for side, part in enumerate((left, right)))
        pairs = np.array([(a << 32 | b, time) for (a, b), time in rank.items()])
        self._pair, self._time = pairs[np.argsort(pairs[:, 0])].T.copy()
        deepest = max(len(edge) for both in edges.values() for edge in both)
        # By side, depth and token: what stands at that side while the token is made, and until when.
        self._edge = np.full((2, deepest, max(self.texts) + 1, 2), -1, np.int32)
        for token, both in edges.items():
            for side, edge in enumerate(both):
                self._edge[side, : len(edge), token] = edge
        self._tested, self._apart = np.full(1 << 20, -1), np.zeros(1 << 20, bool)
        return symbols

    def _build_automaton(self, symbols: dict[int, tuple[int, ...]]) -> None:
        """Suffix automaton of all tokens, and for each state the next shorter token that ends there."""
        steps, link, length, ends = [{}], [-1], [0], {}

        def new_state(row: dict[int, int], size: int, suffix: int) -> int:
            steps.append(row)
            length.append(size)
            link.append(suffix)
            return len(steps) - 1

        def target(state: int, symbol: int) -> int:
            """The state one symbol on that holds nothing longer than this path; split off if need be."""
            to = steps[state][symbol]
            if length[to] == length[state] + 1:
                return to
            part = link[to] = new_state(dict(steps[to]), length[state] + 1, link[to])
            while state >= 0 and steps[state].get(symbol) == to:
                steps[state][symbol] = part
                state = link[state]
            return part

        for token, sequence in symbols.items():
            state = 0
            for symbol in sequence:
                if symbol not in steps[state]:
                    made, above = new_state({}, length[state] + 1, 0), state
                    while above >= 0 and symbol not in steps[above]:
                        steps[above][symbol] = made
                        above = link[above]
                    if above >= 0:
                        link[made] = target(above, symbol)
                    state = made
                else:
                    state = target(state, symbol)
            ends[state] = token
        shorter = [0] * len(steps)
        for state in sorted(range(1, len(steps)), key=length.__getitem__):
            shorter[state] = link[state] if link[state] in ends else shorter[link[state]]
        moves = np.array([(state << 9 | symbol, to) for state, row in enumerate(steps) for symbol, to in row.items()])
        self._move, self._to = moves[np.argsort(moves[:, 0])].T.copy()
        self._link, self._length, self._shorter = np.array(link), np.array(length), np.array(shorter)
        self._token = np.array([ends.get(state, -1) for state in range(len(steps))])
        self._one_by_one = None

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each left token and the right one after it are the encoding of their joined texts."""
        pairs = left << 32 | right
        cell = mix(pairs.astype(np.uint64)) >> np.uint64(44)
        new = np.unique(pairs[self._tested[cell] != pairs])
        if not len(new):
            return self._apart[cell]
        apart = np.concatenate([self._test_apart(part) for part in np.array_split(new, len(new) // 100_000 + 1)])
        result = self._apart[cell]
        tested = self._tested[cell] != pairs
        result[tested] = apart[np.searchsorted(new, pairs[tested])]
        into = mix(new.astype(np.uint64)) >> np.uint64(44)
        into, first = np.unique(into, return_index=True)
        self._tested[into], self._apart[into] = new[first], apart[first]
        return result

    def _test_apart(self, pairs: np.ndarray) -> np.ndarray:
        """No merge joins the end of the left token to the start of the right one.

        One would if both of its sides stood there at its time. Of two equal merges the one further
        left comes first: at its end the left token wins, at its start the right token loses.
        """
        apart = np.ones(len(pairs), bool)
        for ending in self._edge[1]:
            for starting in self._edge[0]:
                (a, until), (b, to) = ending[pairs >> 32].T.astype(np.int64), starting[pairs & 0xFFFFFFFF].T.astype(np.int64)
                there = np.flatnonzero(apart & (a >= 0) & (b >= 0))
                if not len(there):
                    break
                merge = a[there] << 32 | b[there]
                at = np.minimum(np.searchsorted(self._pair, merge), len(self._pair) - 1)
                time = self._time[at]
                apart[there[(self._pair[at] == merge) & (time < until[there]) & (time <= to[there])]] = False
        return apart

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after another, and the number of ids of each word.

        Words advance together, one byte at a time, in a few array operations for all of them.
        """
        offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
        symbols = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].astype(np.int64)
        start, sizes = offsets[:-1] - offsets[0], np.diff(offsets)
        symbols[start + sizes - 1] += WORD_END
        prefix = start + np.arange(len(words))  # where the prefixes of each word are stored, the empty one first
        last = np.full(len(symbols) + len(words), -1)  # by prefix: the last token of its encoding
        cut = np.zeros_like(last)  # by prefix: where that token starts
        for word in np.flatnonzero(sizes > LONG_WORD):
            prefixes = slice(prefix[word], prefix[word] + sizes[word] + 1)
            last[prefixes], cut[prefixes] = self._last_tokens(symbols[start[word] : start[word] + sizes[word]].tolist())
        order = np.argsort(-sizes, kind="stable")
        order = order[np.count_nonzero(sizes > LONG_WORD) :]
        active = np.searchsorted(-sizes[order], -np.arange(sizes[order].max(initial=0)), "left")
        state, matched = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        for done, n in enumerate(active):
            now = order[:n]
            self._advance(state, matched, now, symbols[start[now] + done])
            at = state[now]
            ending = np.where((self._token[at] >= 0) & (self._length[at] == matched[now]), at, self._shorter[at])
            open_ = np.arange(n)
            while len(open_):
                token = self._token[ending[open_]]
                begin = done + 1 - self._length[ending[open_]]
                before = last[prefix[now[open_]] + begin]
                fits = begin == 0
                fits[~fits] = self._stay_apart(before[~fits], token[~fits])
                place = prefix[now[open_[fits]]] + done + 1
                last[place], cut[place] = token[fits], begin[fits]
                open_ = open_[~fits]
                ending[open_] = self._shorter[ending[open_]]
        used, word, end = np.zeros(len(last), bool), np.arange(len(words)), sizes
        while len(word):
            used[prefix[word] + end] = True
            end = cut[prefix[word] + end]
            word, end = word[end > 0], end[end > 0]
        upto = np.concatenate([[0], np.cumsum(used)])
        return last[used], upto[prefix + sizes + 1] - upto[prefix]

    def _last_tokens(self, symbols: list[int]) -> tuple[list[int], list[int]]:
        """For each prefix of one long word: the last token of its encoding, and where that starts."""
        if self._one_by_one is None:
            moves = dict(zip(self._move.tolist(), self._to.tolist()))
            self._one_by_one = moves, *(x.tolist() for x in (self._link, self._length, self._shorter, self._token))
        moves, link, length, shorter, token = self._one_by_one
        last, cut, state, matched, tested = [-1], [0], 0, 0, {}
        for end, symbol in enumerate(symbols, 1):
            while (to := moves.get(state << 9 | symbol)) is None:
                state = link[state]
                matched = length[state]
            state, matched = to, matched + 1
            ending = state if token[state] >= 0 and length[state] == matched else shorter[state]
            while begin := end - length[ending]:
                pair = last[begin], token[ending]
                if pair not in tested:
                    tested[pair] = self._stay_apart(*np.array(pair)[:, None])[0]
                if tested[pair]:
                    break
                ending = shorter[ending]
            last.append(token[ending])
            cut.append(begin)
        return last, cut

    def _advance(self, state: np.ndarray, matched: np.ndarray, words: np.ndarray, symbols: np.ndarray) -> None:
        """Moves each word's state on by its next symbol, over shorter suffixes where none leads on."""
        while len(words):
            move = state[words] << 9 | symbols
            at = np.minimum(np.searchsorted(self._move, move), len(self._move) - 1)
            found = self._move[at] == move
            state[words[found]] = self._to[at[found]]
            matched[words[found]] += 1
            words, symbols = words[~found], symbols[~found]
            state[words] = self._link[state[words]]
            matched[words] = self._length[state[words]]

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of texts without white space, one after another, and the number of ids of each."""
        words, counts, added = [], [], {}
        for chunk in chunks.cast(pa.large_string()).to_pylist():
            before = len(words)
            if max(chunk) < self._latin_end and "<" not in chunk:
                words += self._latin_word.findall(chunk.lower())
            else:
                for part in self._at_added.split(chunk):
                    if part in self._added:
                        added[len(words)] = self._added[part]
                        words.append("?")
                    else:
                        words += [word for word, _ in self._splitter.pre_tokenize_str(self._normalizer.normalize_str(part))]
            counts.append(len(words) - before)
        coded = pa.array(words, pa.large_string()).cast(pa.large_binary()).dictionary_encode()
        ids, sizes = self.encode_words(coded.dictionary)
        which = coded.indices.to_numpy()
        start, size = (np.cumsum(sizes) - sizes)[which], sizes[which]
        ids = ids[ranges(start, size)]
        upto = np.concatenate([[0], np.cumsum(size)])
        ids[upto[list(added)]] = list(added.values())
        word = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        return ids, np.diff(upto[word])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a slice of texts, one after another, and where those of each text start and the last end."""
        words, first = word_strings(data, offsets, AS_IS)
        coded = words.dictionary_encode()
        known = pc.index_in(coded.dictionary, value_set=self._chunks)
        place = known.fill_null(0).to_numpy().astype(np.int64)
        new = known.is_null()
        place[new.to_numpy(zero_copy_only=False)] = len(self._chunks) + np.arange(known.null_count)
        if known.null_count:
            chunks = coded.dictionary.filter(new)
            ids, sizes = self._encode_chunks(chunks)
            self._chunks = pa.concat_arrays([self._chunks, chunks])
            self._ids, self._sizes = np.concatenate([self._ids, ids.astype(np.uint32)]), np.concatenate([self._sizes, sizes])
        each = place[coded.indices.to_numpy()]
        size = self._sizes[each]
        ids = self._ids[ranges((np.cumsum(self._sizes) - self._sizes)[each], size)]
        if len(self._chunks) >= REMEMBERED:
            self._forget()
        return ids, np.concatenate([[0], np.cumsum(size)])[first]


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary in a tokenizer definition file that the driver can read."""
    return Vocabulary(Path(path).read_text(encoding="utf-8"))


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text", name: str = "ids") -> DataFrame:
    """``docs`` with the ids of each text in place of the text: packed, little-endian, four bytes an id.

    A null text has no ids, like an empty one. A column of ``docs`` called ``name`` is replaced. The
    vocabulary has a fixed size and is sent to every task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        ids, starts = shared.value.encode(data, offsets)
        buffers = [None, pa.py_buffer((4 * starts).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
        return pa.Array.from_buffers(pa.binary(), len(starts) - 1, buffers)

    return _replaced(docs if text_column == name else docs.drop(name), text_column, name, "binary", encode)


def with_decoded_text(encoded: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids", name: str = "decoded") -> DataFrame:
    """``encoded`` with the text of packed ids beside them: the tokens' own texts, joined by spaces.

    Null ids give an empty text. A column of ``encoded`` called ``name`` is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast([vocabulary.texts.get(i) for i in range(max(vocabulary.texts) + 1)])

    def decode(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        tokens = pa.array(shared.value, pa.string()).take(pa.array(np.frombuffer(data.tobytes(), "<u4")))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array((offsets // 4).astype(np.int32)), tokens), " ")

    return _replaced(encoded.withColumn(name, F.col(ids_column)), name, name, "string", decode)


def _replaced(df: DataFrame, column: str, name: str, kind: str, change) -> DataFrame:
    """``df`` without ``column`` but with ``name`` as its last one, computed from slices of its bytes."""
    position = df.columns.index(column)
    schema = df.drop(column).withColumn(name, F.lit(None).cast(kind)).schema

    def apply(batches: Batches) -> Batches:
        for batch in batches:
            for row, data, offsets in byte_slices(batch.column(position), size=4_000_000):
                part = batch.slice(row, len(offsets) - 1)
                others = [c for i, c in enumerate(part.columns) if i != position]
                yield pa.record_batch([*others, change(data, offsets)], schema.names)

    return df.mapInArrow(apply, schema)
