"""Attack signatures and labels.

A signature is an unanchored Java regular expression tested against the raw
payload, with no decoding or trimming. Order is priority: a log line gets the
label of the first signature that matches anywhere in it.
"""

from __future__ import annotations

from typing import NamedTuple


class Signature(NamedTuple):
    """A labelled pattern.

    ``hints`` optionally lists lower-case literals of which every match of the
    pattern contains at least one, ignoring ASCII case. They let the engine
    skip the regular expression on the many payloads that contain none of
    them; they never change which payloads match.
    """

    label: str
    pattern: str
    hints: tuple[str, ...] = ()


# The detection rules in priority order: (label, regular expression).
# Signatures 1 and 4 are case-sensitive; a leading (?i) covers every alternative.
DEFAULT_SIGNATURES: tuple[Signature, ...] = (
    Signature("SSH_BRUTE_FORCE", r"Failed password|authentication failure",
              ("failed password", "authentication failure")),
    Signature("SQL_INJECTION", r"(?i)UNION\s+SELECT|' OR '1'='1|sleep\(\d+\)",
              ("union", "' or '1'='1", "sleep(")),
    Signature("XSS_ATTACK", r"(?i)<script>|javascript:|onerror=",
              ("<script>", "javascript:", "onerror=")),
    Signature("PATH_TRAVERSAL", r"\.\./\.\./|/etc/passwd",
              ("../../", "/etc/passwd")),
    Signature("SCANNER_TOOL", r"(?i)nmap|masscan|dirbuster",
              ("nmap", "masscan", "dirbuster")),
)

NORMAL_TRAFFIC = "NORMAL_TRAFFIC"
CARDING_FRAUD = "CARDING_FRAUD"

# Topic names of the two feeds.
LOG_TOPIC = "syslogs"
CARD_TOPIC = "fraud_alerts"

# Leftmost dotted quad in a payload; not validated (999.1.1.1 is kept).
IPV4_PATTERN = r"(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})"


def signature(label: str, signatures=DEFAULT_SIGNATURES) -> Signature:
    """Return the signature with this label."""
    for sig in signatures:
        if sig.label == label:
            return sig
    raise KeyError(label)
