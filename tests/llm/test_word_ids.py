"""Token ids of words from the cache against the tokenizer itself; all texts are made up for the test."""

import numpy as np
import pytest
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from tillwise.llm.packing import WordCache

TEXTS = ["", " ", "Plain words, and (more) words... Plain!", "it's 'tis we'll don't' a'. 3.14 1,000. a_b_ x-y- __", "Émile été, naïve; straße: Ž. Привет, мир! ёж.",
         "a…, x½. ١, 中。中, ª, µ! é. İ, ŉ? ſ.", "a\x1cb, Σας. <|end|> x.", "word word, word,, word,. ,word"]


def tokenizer(pattern: str) -> Tokenizer:
    """A small tokenizer of bytes that joins "wo", "rd" and ",." if ``pattern`` keeps them together, and "d," too."""
    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    merges = [("w", "o"), ("r", "d"), ("wo", "rd"), (",", "."), ("d", ","), ("Ã", "©")]
    vocabulary = {t: i for i, t in enumerate([*letters, *(a + b for a, b in merges)])}
    found = Tokenizer(models.BPE(vocabulary, merges))
    found.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
    found.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(Regex(pattern), "removed", invert=True),
                                                   pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return found


@pytest.mark.parametrize(("pattern", "by_kind"), [(r"'s|'t|'ll|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+", True), (r"\S+", False), (r"\p{L}+|[^\s\p{L}]+", False)])
def test_cached_ids_are_those_of_the_tokenizer(pattern, by_kind):
    plain = tokenizer(pattern)
    cache = WordCache(plain.to_str(), "<u2", most=5)
    assert cache.by_kind == by_kind
    for texts in (TEXTS, TEXTS[::-1], TEXTS[2:4]):
        assert [np.frombuffer(ids, "<u2").tolist() for ids in cache(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_of_letters_are_not_normalized_again():
    cache, seen = WordCache(tokenizer(r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+").to_str(), "<u2"), []
    encode = cache._encode
    cache._encode = lambda text: seen.append(text) or encode(text)
    cache(["Words, été. мир! words", "words. 7up"])
    assert sorted(" ".join(seen).split()) == ["!", ",", ".", "7up"]
