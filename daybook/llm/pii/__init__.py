"""PII detection and redaction using only built-in Spark functions.

High-recall regexes generate overlapping candidate spans (``candidates``). Gradient-boosted trees
score them on format and context features, and thresholds calibrated on held-out examples select
the final spans (``model``). The trees are compiled to SQL, so detection runs as a single projection
inside the JVM (``redaction``).
"""

from daybook.llm.pii.candidates import KINDS
from daybook.llm.pii.examples import starter_examples
from daybook.llm.pii.model import SpanModel
from daybook.llm.pii.redaction import find_personal_data, redact

__all__ = ["KINDS", "SpanModel", "find_personal_data", "redact", "starter_examples"]
