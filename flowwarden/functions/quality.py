"""Fixed text rules that score an alert explanation (completeness, actionability, conciseness)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowwarden.functions.text import sentence_count, strip_ws, word_count

# Verbs that make an explanation or action actionable.
ACTION_VERBS = ["check", "review", "inspect", "isolate", "block", "validate", "escalate", "collect",
                "apply", "enforce"]
# Words that tie an explanation to network context.
CONTEXT_WORDS = ["traffic", "activity", "attack", "network", "service"]


def _contains_any(text_lower: Column, words: list[str]) -> Column:
    cond = None
    for w in words:
        part = text_lower.contains(w)
        cond = part if cond is None else (cond | part)
    return cond


def _present(c: Column) -> Column:
    return F.when(c.isNull() | (c.cast("string") == ""), F.lit(0.0)).otherwise(F.lit(1.0))


def evidence_names(top_features: Column, first: int) -> Column:
    """Non-null feature names among the first ``first`` evidence entries."""
    names = F.transform(F.slice(F.coalesce(top_features, F.array()), 1, first), lambda e: e["feature"])
    return F.filter(names, lambda n: n.isNotNull())


def names_in_text(text: Column) -> Column:
    """Feature names given as evidence in exported text, in text order; none for null.

    A JSON list gives one name per element: an object's ``feature``, else the element itself. Other JSON
    gives none. Text that isn't JSON is split at commas.
    """
    # The parser stops after the first value; whatever follows it breaks the text inside an object or inside a list.
    inside = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = inside.isNotNull() & F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    entries = F.try_variant_get(inside, "$.v", "array<variant>")
    name = lambda e: F.coalesce(F.when(F.schema_of_variant(e).startswith("OBJECT"), F.try_variant_get(e, "$.feature", "string")),
                                F.try_variant_get(e, "$", "string"))
    listed = F.filter(F.transform(entries, name), lambda n: n.isNotNull())
    parts = F.filter(F.transform(F.split(text, ","), strip_ws), lambda part: part != "")
    return F.coalesce(F.when(alone, listed).otherwise(parts), F.array().cast("array<string>"))


def named_share(names: Column, text: Column) -> Column:
    """Share of ``names`` found in ``text`` (case ignored); null when there are no names."""
    low = F.lower(F.coalesce(text, F.lit("")))
    found = F.size(F.filter(names, lambda n: low.contains(F.lower(n))))
    return F.when(F.size(names) > 0, found / F.size(names))


def completeness(attack_type: Column, confidence: Column, risk: Column, top_features: Column,
                 text: Column) -> Column:
    low = F.lower(strip_ws(F.coalesce(text, F.lit(""))))
    required = (_present(attack_type) + _present(confidence) + _present(risk)) / 3.0
    feature_share = F.coalesce(named_share(evidence_names(top_features, 3), low), F.lit(0.0))
    context = F.when(_contains_any(low, CONTEXT_WORDS), 1.0).otherwise(0.0)
    return F.least(F.lit(1.0), 0.4 * required + 0.4 * feature_share + 0.2 * context)


def actionability(action: Column, text: Column) -> Column:
    act = strip_ws(F.coalesce(action, F.lit("")))
    both = F.lower(F.concat_ws(" ", act, strip_ws(F.coalesce(text, F.lit("")))))
    has_action = F.when(act != "", 1.0).otherwise(0.0)
    has_verb = F.when(_contains_any(both, ACTION_VERBS), 1.0).otherwise(0.0)
    specific = F.when(word_count(act) >= 5, 1.0).otherwise(0.0)
    return 0.4 * has_action + 0.4 * has_verb + 0.2 * specific


def conciseness(text: Column) -> Column:
    words = word_count(text)
    sentences = sentence_count(text)
    length = (F.when((words >= 30) & (words <= 90), 1.0)
              .when(((words >= 20) & (words < 30)) | ((words > 90) & (words <= 110)), 0.7)
              .when(words > 0, 0.4).otherwise(0.0))
    sentence_part = F.greatest(F.lit(0.0), 1.0 - 0.25 * F.abs(sentences - 3))
    return 0.7 * length + 0.3 * sentence_part
