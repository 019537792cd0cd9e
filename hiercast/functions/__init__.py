"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from hiercast.functions.labels import (
    class_label,
    class_of_label,
    item_label,
    item_of_label,
    residual,
    tier_of_label,
)

__all__ = ["class_label", "class_of_label", "item_label", "item_of_label", "residual",
           "tier_of_label"]
