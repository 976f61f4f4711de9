"""Feature column expressions for the random forest that classifies candidate secrets.

Each finding has a file ``path``, a ``value``, and the context ``before`` and ``after`` the value.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystream.llm.corpus import null_to_empty

# Regex patterns for the published formats of well-known credentials.
SECRET_FORMATS = {
    "private_key": r"-----BEGIN [A-Z ]*PRIVATE KEY",
    "aws_access_key": r"(?:AKIA|ASIA)[A-Z0-9]{16}$",
    "github_token": r"(?:gh[oprsu]_[A-Za-z0-9]{36}|github_pat_\w{22})",
    "gitlab_token": r"glpat-[\w-]{20}",
    "google_api_key": r"AIza[\w-]{35}$",
    "slack_token": r"xox[abprs]-[A-Za-z0-9-]{10}",
    "stripe_key": r"[rs]k_(?:live|test)_[A-Za-z0-9]{16}",
    "json_web_token": r"eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,}",
}

# Words that are common in identifiers and placeholders.
DICTIONARY = tuple("""
    access account admin api application auth base buffer build cache change check class client code
    config connection content context controller create data database default delete demo dummy empty
    enter environ error event example factory fake false field file foo format function get handler
    header here host index input insert item key list load local manager message model module name
    none null number object output param passwd password path placeholder private provider public
    read redacted replace request required resource response result sample secret server service
    session set settings store string system test text this todo token true type undefined update
    user util value version view with write your
    """.split())

# Keywords that indicate a secret, a harmless identifier and a placeholder value, respectively.
_SECRET_WORDS = "pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|access)?key|credentials?|auth|bearer"
_HARMLESS_WORDS = (
    "commit|sha\\d*|md5|hash|checksum|digest|etag|uuid|id|version|build|order|integrity"
)
_PLACEHOLDER_WORDS = "example|sample|dummy|fake|placeholder|your|todo|mock"
# Path keywords for tests and documentation, configuration, and generated files, respectively.
_EXAMPLE_PATHS = "tests?|spec|fixtures?|examples?|samples?|docs?|readme|md"
_CONFIG_PATHS = "env|config|settings|secrets?|credentials|properties|ya?ml|ini|deploy"
_GENERATED_PATHS = "lock|sum|vendor|node_modules|min|dist|changelog"

_CLASS_RUN = "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"


def detect_secret_format(value: Column) -> Column:
    """Return the name of the known credential format that the value matches, or null."""
    return F.coalesce(
        *(
            F.when(value.rlike(f"^{pattern}"), name)
            for name, pattern in SECRET_FORMATS.items()
        )
    )


def build_features(dictionary: Sequence[str] = DICTIONARY) -> dict[str, Column]:
    """Return the feature columns for a finding, keyed by name. Features are never null."""
    value = null_to_empty("value")
    path, before, after = (
        _normalize_words(null_to_empty(name)) for name in ("path", "before", "after")
    )
    length = F.greatest(F.length(value), F.lit(1))
    word_pattern = "|".join(
        re.escape(word.lower()) for word in sorted(dictionary, key=len, reverse=True)
    )

    def match_ratio(pattern: str, text: Column = value) -> Column:
        return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))) / length

    context = F.concat_ws(" ", before, after)
    features = {
        "length": F.length(value),
        "class_transitions": (F.regexp_count(value, F.lit(_CLASS_RUN)) - 1) / length,
        "repeated_characters": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio("[0-9]"),
        "symbols": match_ratio("[^a-zA-Z0-9]"),
        "dictionary_coverage": match_ratio(word_pattern, F.lower(value)),
        "known_format": detect_secret_format(value).isNotNull(),
        "code_like": value.rlike(r"^[$%{<\[]|[(\[]"),
        "example_path": _contains_keyword(path, _EXAMPLE_PATHS),
        "config_path": _contains_keyword(path, _CONFIG_PATHS),
        "generated_path": _contains_keyword(path, _GENERATED_PATHS),
        "named_as_secret": _ends_with_keyword(before, _SECRET_WORDS)
        | before.rlike(r"://[^\s:/@]+:\z"),
        "named_as_harmless": _ends_with_keyword(before, _HARMLESS_WORDS),
        "assigned": before.rlike(r"""[=:][ \t]*["']?\z"""),
        "secret_word_near": _contains_keyword(context, _SECRET_WORDS),
        "made_up_word_near": _contains_keyword(context, _PLACEHOLDER_WORDS),
    }
    return {name: column.cast("double") for name, column in features.items()}


def _normalize_words(text: Column) -> Column:
    """Split camelCase words with underscores and convert to lowercase."""
    return F.lower(F.regexp_replace(text, "(?<=[a-z])(?=[A-Z])", "_"))


def _contains_keyword(text: Column, keywords: str) -> Column:
    return text.rlike(f"(?<![a-z])(?:{keywords})(?![a-z])")


def _ends_with_keyword(text: Column, keywords: str) -> Column:
    return text.rlike(rf"(?<![a-z])(?:{keywords})(?: is)?[^a-z0-9]{{1,6}}\z")
