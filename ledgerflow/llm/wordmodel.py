"""Word pairs with hierarchical Dirichlet smoothing, scored where they are counted.

Of ``N`` tokens of a language, ``n(w)`` are the word ``w``, and ``n(c w)`` follow the word ``c``:

    p(w)     = (n(w) + NEW) / (N + NEW * N)
    p(w | c) = (n(c w) + PAIR * p(w)) / (n(c) + PAIR)

The logarithm has one term for the pair and one for ``c``, so each token needs only the counts
of its own word. All tokens of a word meet in one bucket, those of a common word in several with
its count at hand, and the model, which grows with the corpus, is never gathered. A document's
own tokens are left out of the counts that score it.
"""

from __future__ import annotations

import numpy as np

from ledgerflow.llm.textarrays import NOT_BLANK, Texts, hash_text_spans, mix

#: Weight of a word's overall frequency against the pairs seen after a context.
PAIR = 100.0
#: What each word has besides its count. ``N`` tokens have at most ``N`` different words.
NEW = 0.1
_BLANK, _UNSPACED = 0, 2


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between blanks, and single characters of scripts that have none: starts, ends, and the first of each text."""
    data, size = texts.data, len(texts.data)
    kinds, new = NOT_BLANK[data].astype(np.uint8), np.ones(size, bool)
    long = np.flatnonzero(data >= 0xE0)
    two = data[long].astype(np.uint16) << 8 | data[long + 1]
    # Thai and Lao, Burmese, Khmer, then kana and Chinese characters, then those of four bytes.
    scripts = ((0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xF090, 0xF4BF))
    heads = long[np.logical_or.reduce([(two >= low) & (two <= high) for low, high in scripts])]
    for k in range(3):
        kinds[heads + k] = _UNSPACED
    kinds[heads[data[heads] >= 0xF0] + 3] = _UNSPACED
    new[1:] = kinds[1:] != kinds[:-1]
    new[heads] = new[texts.offsets[texts.offsets < size]] = True
    bounds = np.flatnonzero(new)
    filled = kinds[bounds] != _BLANK
    starts = bounds[filled]
    return starts, np.append(bounds[1:], size)[: len(bounds)][filled], np.searchsorted(starts, texts.offsets)


def token_pairs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every token and of its pair with the one before, and the text of each.

    A token of its own ends each text and comes before its first word, so every token is a context once.
    """
    starts, ends, firsts = tokens(texts)
    sizes = np.diff(firsts)
    text = np.repeat(np.arange(len(texts)), sizes + (sizes > 0))
    last = np.flatnonzero(np.append(text[1:] != text[:-1], True)) if len(text) else np.zeros(0, np.int64)
    words = np.ones(len(text), np.uint64)
    inner = np.ones(len(text), bool)
    inner[last] = False
    words[inner] = hash_text_spans(texts, starts, ends, fold=True)
    before = np.roll(words, 1)
    return words, mix(words + mix(before) * np.uint64(3)), text


def _others(owner: np.ndarray, value: np.ndarray) -> np.ndarray:
    """How often each entry's value occurs with other owners."""
    order = np.lexsort((owner, value))
    owner, value = owner[order], value[order]
    new = np.ones(len(order), bool)
    new[1:] = value[1:] != value[:-1]
    own = new.copy()
    own[1:] |= owner[1:] != owner[:-1]
    found = np.empty(len(order), np.int64)
    sizes = [np.diff(np.append(np.flatnonzero(x), len(order))) for x in (new, own)]
    found[order] = np.repeat(sizes[0], sizes[0]) - np.repeat(sizes[1], sizes[1])
    return found


def log_terms(owner: np.ndarray, word: np.ndarray, pair: np.ndarray, total: int, counted: bool = False) -> np.ndarray:
    """What each token adds to its text's log-probability: as a word, and as the context of the next one.

    ``counted`` says that ``word`` is already how often other texts have the word.
    """
    words, pairs = word.astype(np.int64) if counted else _others(owner, word), _others(owner, pair)
    return np.log(pairs + PAIR * (words + NEW) / (total + NEW * total)) - np.log(words + PAIR)
