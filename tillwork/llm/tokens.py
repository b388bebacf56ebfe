"""Turning texts into token ids inside a task."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillwork.llm.batches import lengths_to_offsets, slice_by_budget, split_words

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_SENTINEL = "^"
_BYTES_PER_CALL = 1 << 13
_REMEMBERED_BYTES = 96 << 20

# Many kinds of white space between many kinds of word.
_PROBE_TEXT = " It's a\ttest ,  of the 12 3\n\nÉté \u0301x\r\n( ) . .\x0b字 字\x0cend "


class TextEncoder:
    """Encodes with the tokenizer that a JSON ``definition`` describes, adding no special tokens.

    A tokenizer that drops white space gives a word the same ids wherever it stands. Each different word
    is then encoded once and remembered, up to a fixed amount of memory, which is several times faster.
    Other tokenizers get whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._forget()

    def largest_id(self) -> int:
        """No text gets a higher id than this."""
        return max(
            Tokenizer.from_str(self._definition)
            .get_vocab(with_added_tokens=True)
            .values(),
            default=0,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets between the texts."""
        if not self._drops_white_space:
            lists = _encode_in_batches(self._encode_each, texts)
            return lists.flatten().to_numpy(), lists.offsets.to_numpy()
        words = split_words(texts)
        lists = self._ids_of(words.distinct).take(words.codes)
        return (
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy())[words.offsets],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        return (
            self._encode_each([_PROBE_TEXT])
            .flatten()
            .equals(self._encode_each(_PROBE_TEXT.split()).flatten())
        )

    def _encode_each(self, texts: list[str]) -> pa.Array:
        return pa.array(
            [
                text.ids
                for text in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ],
            _TOKEN_IDS_TYPE,
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Like :meth:`_encode_each` but faster: as one text with a mark after each word, if no word gives that id."""
        ids, mark = (
            row.values.to_numpy()
            for row in self._encode_each(
                [f" {_SENTINEL} ".join([*words, ""]), _SENTINEL]
            )
        )
        ends = np.flatnonzero(np.isin(ids, mark))
        if len(mark) != 1 or len(ends) != len(words):
            return self._encode_each(words)
        return pa.LargeListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )

    def _ids_of(self, distinct: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        met_at = pc.index_in(self._words, value_set=distinct).fill_null(-1).to_numpy()
        places = np.full(len(distinct), -1)
        places[met_at[met_at >= 0]] = np.flatnonzero(met_at >= 0)
        new = distinct.filter(places < 0)
        places[places < 0] = len(self._words) + np.arange(len(new))
        self._words = pa.concat_arrays([self._words, new])
        self._ids = pa.concat_arrays(
            [self._ids, _encode_in_batches(self._encode_words, new)]
        )
        return self._ids.take(places)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


def _encode_in_batches(
    encode: Callable[[list[str]], pa.Array], texts: pa.Array
) -> pa.Array:
    parts = slice_by_budget(pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL)
    return pa.chunked_array(
        [encode(texts[rows].to_pylist()) for rows in parts], _TOKEN_IDS_TYPE
    ).combine_chunks()
