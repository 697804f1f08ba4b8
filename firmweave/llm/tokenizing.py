"""Turning texts into token ids inside a task, with a vocabulary file of the ``tokenizers`` library."""

import codecs
import os
import re
from array import array
from itertools import pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from firmweave.llm.arrays import split_words, text_bytes

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# A plain word has only letters of ASCII and Latin-1, and may be followed by this punctuation.
LETTERS = "".join(re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", bytes(range(256)).decode("latin-1")))
PUNCTUATION = '!"#$%&)*,.:;?'
PLAIN_WORD = f"^[{LETTERS}]+[{PUNCTUATION}]*$"
MAX_REMEMBERED_BYTES = 24 << 20
# A text on which encoding word by word has to give the tokenizer's own ids.
PROBE_TEXT = f"  The QUICK,\tbrown  Füße; it's 1984!!\r\n\n(Été) e\u0301 \u0301x\u00a0東京 {LETTERS}{PUNCTUATION}"

# A fragment of only Latin, Russian or common Chinese letters is one word, and goes to the tokenizer's model directly.
ONE_WORD = f"^ ?[{LETTERS}\u0100-\u017f\u0410-\u044f\u4e00-\u9fa5]+$"
# How a byte-level model spells each byte: a visible one as in Latin-1, the others in turn from U+0100 on.
NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + NON_PRINTABLE_BYTES.index(code) if code in NON_PRINTABLE_BYTES else code
    )
    for code in range(256)
)
# The first bytes of the UTF-8 forms of all white space beyond ASCII.
WIDE_SPACE_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
BYTE_VALUES = np.arange(256)
# The bytes that begin neither white space nor an added token, and those that end a letter of Latin-1 after 0xC3.
IS_WORD_START = (BYTE_VALUES > ord(" ")) & ~np.isin(
    BYTE_VALUES, [*WIDE_SPACE_BYTES, *b"<["]
)
IS_ACCENTED_LAST_BYTE = np.isin(
    BYTE_VALUES, [letter.encode()[1] for letter in LETTERS if not letter.isascii()]
)
IS_ALPHANUMERIC = np.array([bytes([code]).isalnum() for code in range(256)])
IS_PUNCTUATION = np.isin(BYTE_VALUES, list(PUNCTUATION.encode()))


def read_tokenizer(
    path: str | None = None, default_name: str = DEFAULT_TOKENIZER
) -> str:
    """The definition in a tokenizer file; without a path, in that of the default name in ``$TOKENIZER_DIR``.

    It travels with the job, so only the machine that starts the job needs the file.
    """
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    ).read_text(encoding="utf-8")


class TextEncoder:
    """Encodes texts as the tokenizer does, without added special tokens, padding or truncation.

    A tokenizer that drops white space and case gives a word the same ids wherever it stands. Then the encoder sends
    each word through the tokenizer once and remembers its ids, which is several times as fast. Other tokenizers fail
    the probe for that, and get whole texts.

    Attributes:
        id_type: The type code, for ``array`` and NumPy, of the ids that ``encode`` packs into bytes.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.id_type = "H" if self.tokenizer.get_vocab_size() <= 2**16 else "I"
        self.known_words = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.binary())

        # How each letter reaches the tokenizer's model. With that, a plain word needs none of the steps before it.
        self.spellings = {}
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        for letter in LETTERS if pre_tokenizer else "":
            pieces = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(letter) if normalizer else letter
            )
            self.spellings[ord(letter)] = "".join(piece for piece, _ in pieces)

        # An added token must neither span two words nor hide in a plain one.
        added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.by_word = not any(
            re.search(rf"\s|^[{LETTERS}{PUNCTUATION}]+$", content) for content in added
        )
        self.by_word &= self.encode(
            pa.array([PROBE_TEXT])
        ).to_pylist() == self._encode_whole([PROBE_TEXT])

    def encode(self, texts: pa.Array) -> pa.Array:
        """The packed ids of each text. A null text has none."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self.by_word:
            return pa.array(self._encode_whole(texts.to_pylist()), pa.binary())

        vocabulary, words, counts = split_words(texts)
        is_plain = pc.match_substring_regex(vocabulary, PLAIN_WORD)
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(vocabulary, PUNCTUATION)), vocabulary
        )
        endings = pc.if_else(is_plain, pc.utf8_ltrim(vocabulary, LETTERS), "")
        ids = self._look_up(pa.concat_arrays([stems, endings]))
        word_ids = pc.binary_join_element_wise(
            ids[: len(stems)], ids[len(stems) :], b""
        ).take(words)
        return pc.binary_join(
            pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)), word_ids), b""
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The packed ids of each word, tokenizing only those that are new."""
        if self.known_words.nbytes + self.known_ids.nbytes > MAX_REMEMBERED_BYTES:
            self.known_words, self.known_ids = self.known_words[:0], self.known_ids[:0]
        known = len(self.known_words)
        numbered = pa.concat_arrays([self.known_words, words]).dictionary_encode()

        new_words = numbered.dictionary[known:]
        model = self.tokenizer.model
        is_plain = pc.match_substring_regex(new_words, f"^[{LETTERS}]+$").to_numpy(
            zero_copy_only=False
        )
        new_words, new_ids = new_words.to_numpy(zero_copy_only=False), np.empty(
            len(new_words), object
        )
        spelled = "\n".join(new_words[is_plain]).translate(self.spellings).splitlines()
        new_ids[is_plain] = [
            array(self.id_type, [token.id for token in model.tokenize(s)]).tobytes()
            for s in spelled
        ]
        new_ids[~is_plain] = self._encode_whole(new_words[~is_plain].tolist())

        self.known_words = numbered.dictionary
        self.known_ids = pa.concat_arrays(
            [self.known_ids, pa.array(new_ids, pa.binary())]
        )
        return self.known_ids.take(numbered.indices[known:])

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return [array(self.id_type, encoding.ids).tobytes() for encoding in encodings]


class ByteLevelEncoder:
    """Encodes texts as the tokenizer does, into unsigned 32-bit ids, and a byte-level tokenizer's many times as fast.

    No token of such a tokenizer reaches over the space or line break in front of a word, or from a word into the
    punctuation behind it. The encoder cuts texts into *fragments* there, sends each distinct fragment through
    the tokenizer once and remembers its ids. Any other tokenizer gets whole texts.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.known_fragments = pa.array([], pa.large_string())
        self.known_ids = pa.array([], pa.binary())

        # An added token must neither hold a cut nor depend on what stands beside it.
        splitter = self.tokenizer.pre_tokenizer
        self.by_fragment = (
            isinstance(splitter, ByteLevel)
            and splitter.use_regex
            and not (splitter.add_prefix_space or self.tokenizer.normalizer)
            and all(
                re.fullmatch(rf"[<\[][^\s{PUNCTUATION}]*", token.content)
                and not (token.lstrip or token.rstrip or token.single_word)
                for token in self.tokenizer.get_added_tokens_decoder().values()
            )
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, packed in little-endian order. A null text has none."""
        texts = texts.fill_null("")
        if not self.by_fragment:
            return pa.array(map(self._encode_whole, texts.to_pylist()), pa.binary())

        data, bounds = text_bytes(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[bounds] = True
        before_word = IS_WORD_START.take(data[1:]) & ~is_cut[1:-1]
        line_break = data[:-1] == ord("\n")
        is_cut[:-2] |= before_word & (line_break | (data[:-1] == ord(" ")))
        is_cut[1:-1] |= before_word & line_break
        marks = np.flatnonzero(IS_PUNCTUATION.take(data[2:])) + 2
        is_cut[marks] |= IS_ALPHANUMERIC[data[marks - 1]] | (
            (data[marks - 2] == 0xC3) & IS_ACCENTED_LAST_BYTE[data[marks - 1]]
        )

        cuts = np.flatnonzero(is_cut)
        fragments = pa.LargeStringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
        )
        numbered = fragments.dictionary_encode()
        ids = self._look_up(numbered.dictionary).take(numbered.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(cuts.searchsorted(bounds), ids), b""
        )

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        """The packed ids of each fragment, tokenizing only those that are new."""
        if self.known_fragments.nbytes + self.known_ids.nbytes > MAX_REMEMBERED_BYTES:
            self.known_fragments, self.known_ids = (
                self.known_fragments[:0],
                self.known_ids[:0],
            )
        known = len(self.known_fragments)
        numbered = pa.concat_arrays(
            [self.known_fragments, fragments]
        ).dictionary_encode()

        new = numbered.dictionary[known:]
        is_other = pc.invert(pc.match_substring_regex(new, ONE_WORD))
        other_ids = pa.array(
            map(self._encode_whole, new.filter(is_other).to_pylist()), pa.binary()
        )
        words_first = pa.concat_arrays(
            [self._encode_words(new.filter(pc.invert(is_other))), other_ids]
        )
        new_ids = words_first.take(pc.sort_indices(pc.sort_indices(is_other)))

        self.known_fragments, self.known_ids = numbered.dictionary, pa.concat_arrays(
            [self.known_ids, new_ids]
        )
        return self.known_ids.take(numbered.indices[known:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, bounds = text_bytes(words)
        spelled, _ = codecs.charmap_decode(data, "strict", BYTE_TO_UNICODE)
        ids = array("I")
        ends = array("i", [0])
        tokenize = self.tokenizer.model.tokenize
        id_of = attrgetter("id")
        for start, end in pairwise(bounds.tolist()):
            ids.extend(map(id_of, tokenize(spelled[start:end])))
            ends.append(4 * len(ids))
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(ids)]
        )

    def _encode_whole(self, text: str) -> bytes:
        return array(
            "I", self.tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()
