"""Text column expressions: tokenizer, stop-word filter, overlap and containment.

All functions return native Spark column expressions, so they stay inside the
JVM and the optimizer can prune and push around them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark ML's default English stop-word list (StopWordsRemover, "english"),
# 181 words, in the list's own order.
STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by", "for",
    "with", "about", "against", "between", "into", "through", "during", "before", "after",
    "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over", "under",
    "again", "further", "then", "once", "here", "there", "when", "where", "why", "how", "all",
    "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor", "not",
    "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don",
    "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd",
    "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't", "weren't",
    "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't", "wouldn't", "shan't",
    "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could", "here's", "how's", "let's",
    "ought", "that's", "there's", "what's", "when's", "where's", "who's", "why's", "would",
]

# Placeholders for missing paper texts.
UNKNOWN_TITLE = "Unknown Title"
UNKNOWN_ABSTRACT = "Unknown Abstract"
UNKNOWN_AUTHORS = "Unknown Authors"

# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
_WS = r"[ \t\n\x0B\f\r]"
_NOT_WS = r"[^ \t\n\x0B\f\r]"


def tokenize(text: Column) -> Column:
    """Lower-case ``text`` and split it at every single white-space character.

    Empty tokens between or before separators are kept, trailing empty tokens
    are dropped, and the empty string gives ``[""]`` (the behaviour of Spark
    ML's ``Tokenizer``). Null stays null.
    """
    stripped = F.regexp_replace(F.lower(text), _WS + r"+\z", "")
    return (F.when(text == "", F.array(F.lit("")))
            .when(~text.rlike(_NOT_WS), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, _WS)))


def remove_stop_words(tokens: Column) -> Column:
    """Drop default English stop words, keeping order and repeats.

    Tokens are compared in lower case; the empty token is not a stop word.
    """
    return F.filter(tokens, lambda t: ~F.lower(t).isin(STOP_WORDS))


def terms(text: Column) -> Column:
    """Tokenize and remove stop words: the token list every text feature uses."""
    return remove_stop_words(tokenize(text))


def overlap_count(target_tokens: Column, source_tokens: Column) -> Column:
    """Positions of ``target_tokens`` whose token occurs anywhere in ``source_tokens``.

    Repeats on the target side all count; repeats on the source side do not
    matter. Meant for short lists (titles); ``operators.pair_features`` compares
    abstracts by distinct terms and their counts.
    """
    common = F.array_intersect(target_tokens, source_tokens)
    return F.size(F.filter(target_tokens, lambda t: F.array_contains(common, t))).cast("int")


def either_contains(a: Column, b: Column) -> Column:
    """1 when either string contains the other as a substring, else 0."""
    return F.when(a.contains(b) | b.contains(a), F.lit(1)).otherwise(F.lit(0))


def set_cosine(intersection: Column, size_a: Column, size_b: Column) -> Column:
    """Binary cosine |A n B| / sqrt(|A| |B|); NaN when either set is empty."""
    denom = F.sqrt(size_a.cast("double") * size_b.cast("double"))
    return F.when((size_a == 0) | (size_b == 0), F.lit(float("nan"))).otherwise(
        intersection.cast("double") / denom)
