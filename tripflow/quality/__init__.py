"""Declarative checks that compile to Spark aggregates: one pass per table."""

from tripflow.quality.rules import Check, ValidationError, evaluate_checks

__all__ = ["Check", "ValidationError", "evaluate_checks"]
