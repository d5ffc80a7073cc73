"""Three-sentence alert explanations and the playbook they draw on.

The playbook is a plain table keyed by attack family (see
:func:`flowwarden.functions.labels.attack_family`) and can be replaced by callers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowwarden.functions.labels import attack_family

# family -> (context sentence, first recommended action)
PLAYBOOK = {
    "BENIGN": ("The traffic matches the profile of normal service use on this network.",
               "Review the flow only if it touches a sensitive asset and otherwise close the alert."),
    "DDOS": ("Many sources are flooding a service, which threatens its availability for legitimate users.",
             "Apply rate limiting at the network edge and block the dominant source addresses."),
    "DOS": ("A single source is exhausting a service or its connection slots, degrading availability.",
            "Block the offending source and check the target service for resource exhaustion."),
    "PORTSCAN": ("The source is probing many ports, which usually precedes a targeted attack.",
                 "Block the scanning source at the firewall and review which probed ports answered."),
    "BRUTE FORCE": ("Repeated login attempts suggest an attempt to guess account credentials.",
                    "Lock the targeted accounts and enforce multi-factor authentication on the service."),
    "BOTNET": ("The host shows command-and-control behaviour typical of a compromised machine.",
               "Isolate the host from the network and collect memory and disk evidence for analysis."),
    "WEB ATTACK": ("Requests carry payloads aimed at flaws in a web application.",
                   "Inspect the web server logs for the payloads and apply the matching firewall rules."),
    "INFILTRATION": ("Traffic suggests an attacker is moving from a foothold deeper into the network.",
                     "Isolate the affected hosts and escalate to incident response for containment."),
    "RECONNAISSANCE": ("The source is mapping hosts and services, gathering information for a later attack.",
                       "Block the source address and review exposure of the discovered services."),
    "THEFT": ("The flow pattern is consistent with data being collected or exfiltrated from a host.",
              "Isolate the host and validate which data left the network through this flow."),
}
GENERIC_CONTEXT = "The activity does not match a known family and needs analyst judgement."
GENERIC_ACTION = "Review the alert evidence and escalate to the on-call analyst if the activity is unexpected."


def _lookup(family: Column, index: int, fallback: str) -> Column:
    pairs = []
    for key, value in PLAYBOOK.items():
        pairs += [F.lit(key), F.lit(value[index])]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), family), F.lit(fallback))


def context_sentence(attack_type: Column) -> Column:
    return _lookup(attack_family(attack_type), 0, GENERIC_CONTEXT)


def recommended_action(attack_type: Column) -> Column:
    return _lookup(attack_family(attack_type), 1, GENERIC_ACTION)


def explanation_text(attack_type: Column, confidence: Column, evidence: Column) -> Column:
    """Sentence one: class, confidence (1 dp %) and up to three evidence features, each with
    its value and 'up' (contribution >= 0) or 'down'. Then the family context and action."""
    reasons = F.transform(evidence, lambda e: F.format_string(
        "%s (value %s, %s)", e["feature"], e["value"].cast("string"),
        F.when(e["contribution"] >= 0, F.lit("up")).otherwise(F.lit("down"))))
    pct = F.format_number(F.round(confidence.cast("double") * 100.0, 1), 1)
    pct = F.regexp_replace(pct, ",", "")
    first = F.when(
        F.size(evidence) > 0,
        F.format_string("Detected %s traffic with %s%% confidence, driven by %s.",
                        attack_type, pct, F.array_join(reasons, ", ")),
    ).otherwise(F.format_string("Detected %s traffic with %s%% confidence; no single feature dominated.",
                                attack_type, pct))
    return F.concat_ws(" ", first, context_sentence(attack_type), recommended_action(attack_type))
