"""Stop word lists and language detection based on stop word counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidebook.llm.arrays import row_sums
from tidebook.llm.words import TokenizedTexts

# The most frequent function words of each language.
STOP_WORDS = {
    "en": "the of and to a in is it that was for on are as with be by at this from have not or".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec ne ce".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como".split(),
}
LANGUAGES = ("unknown", *STOP_WORDS)


def detect_languages(words: TokenizedTexts) -> np.ndarray:
    """Return the ``LANGUAGES`` index with the most stop word matches for each lowercased text. Ties use the lowest index."""
    stop_word_counts = [np.zeros(len(words.counts), np.int32)]
    for stop_words in STOP_WORDS.values():
        is_stop_word = pc.is_in(
            words.vocabulary, pa.array(stop_words, pa.large_binary())
        ).cast(pa.int32())
        stop_word_counts.append(
            row_sums(is_stop_word.to_numpy()[words.codes], words.offsets)
        )
    return np.argmax(stop_word_counts, axis=0)
