"""Column expressions for comment text: tokens, stop words and keyword labels.

All are built-in Spark expressions, so they run inside whole-stage code generation (the array
filter is interpreted but stays in the JVM) and never leave for a Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token rule: lower-case, then maximal runs of ASCII letters, digits and underscore.
# Accented letters, apostrophes, CJK and emoji separate tokens ("café" -> "caf").
TOKEN_PATTERN = "[a-z0-9_]+"

# Pet-owner phrases of the keyword rule, matched as case-sensitive substrings.
OWNER_PHRASES = ("dog", "I have a dog", "cat", "I have a cat", "my puppy", "my pup", "my kitty")

# Spark's default English stop-word list (StopWordsRemover, "english"), 181 words in its order.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours", "yourself",
    "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself", "it", "its",
    "itself", "they", "them", "their", "theirs", "themselves", "what", "which", "who", "whom",
    "this", "that", "these", "those", "am", "is", "are", "was", "were", "be", "been", "being",
    "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but",
    "if", "or", "because", "as", "until", "while", "of", "at", "by", "for", "with", "about",
    "against", "between", "into", "through", "during", "before", "after", "above", "below", "to",
    "from", "up", "down", "in", "out", "on", "off", "over", "under", "again", "further", "then",
    "once", "here", "there", "when", "where", "why", "how", "all", "any", "both", "each", "few",
    "more", "most", "other", "some", "such", "no", "nor", "not", "only", "own", "same", "so",
    "than", "too", "very", "s", "t", "can", "will", "just", "don", "should", "now", "i'll",
    "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd", "we'd",
    "they'd", "i'm", "you're", "he's", "she's", "it's", "we're", "they're", "i've", "we've",
    "you've", "they've", "isn't", "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't",
    "don't", "doesn't", "didn't", "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't",
    "couldn't", "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's",
    "what's", "when's", "where's", "who's", "why's", "would",
)

# Words removed before topic counts, on top of Spark's default English stop-word list.
CUSTOM_STOP_WORDS = (
    "im", "get", "got", "one", "hes", "shes", "dog", "dogs", "cats", "cat", "kitty", "much",
    "really", "love", "like", "dont", "know", "want", "thin", "see", "also", "never", "go", "ive",
)

# Characters that count as part of a word for whole-word phrase matching.
WORD_CHAR_CLASS = "[A-Za-z0-9_]"


def tokens(text: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    """Lower-case word tokens of ``text`` in order, repeats kept; empty text gives []."""
    return F.regexp_extract_all(F.lower(F.col(text) if isinstance(text, str) else text),
                                F.lit(pattern), 0)


def stop_words(extra: Iterable[str] = CUSTOM_STOP_WORDS) -> list[str]:
    """Default English stop words plus ``extra``, lower-cased, without repeats."""
    seen: dict[str, None] = {}
    for w in [*ENGLISH_STOP_WORDS, *extra]:
        seen.setdefault(w.lower(), None)
    return list(seen)


def remove_stop_words(token_array: Column | str, words: Sequence[str]) -> Column:
    """Tokens that are not stop words, ignoring case; order and repeats are kept.

    ``array_except`` would drop repeats, so this filters element by element instead.
    """
    arr = F.col(token_array) if isinstance(token_array, str) else token_array
    lowered = [w.lower() for w in words]
    return F.filter(arr, lambda t: ~F.lower(t).isin(lowered))


def contains_any(text: Column, phrases: Sequence[str]) -> Column:
    """True where ``text`` contains at least one of ``phrases`` (case-sensitive)."""
    cond = F.lit(False)
    for p in phrases:
        cond = cond | text.contains(p)
    return cond


def keyword_label(
    text: Column | str,
    phrases: Sequence[str] = OWNER_PHRASES,
    whole_word: bool = False,
    ignore_case: bool = False,
) -> Column:
    """1 if ``text`` contains one of ``phrases``, else 0 (int).

    Default: case-sensitive substring, so "vacation" matches "cat" and "My Dog" does not.
    ``whole_word`` requires no ASCII letter, digit or underscore right before and after the
    phrase. ``ignore_case`` lower-cases both sides with locale-independent Unicode rules.
    """
    col = F.col(text) if isinstance(text, str) else text
    if ignore_case:
        col = F.lower(col)
        phrases = [p.lower() for p in phrases]
    if whole_word:
        import re

        alternatives = "|".join(re.escape(p) for p in phrases)
        pattern = f"(?<!{WORD_CHAR_CLASS})(?:{alternatives})(?!{WORD_CHAR_CLASS})"
        hit = col.rlike(pattern)
    else:
        hit = contains_any(col, phrases)
    return F.when(hit, F.lit(1)).otherwise(F.lit(0)).cast("int")
