"""Column expressions: consent predicates and time helpers. All are JVM-side."""

from motionlake.functions.predicates import all_present, consent_status, not_positive, not_zero, positive

__all__ = ["all_present", "consent_status", "not_positive", "not_zero", "positive"]
