"""Column expressions shared by every step: parsing, classes, rounding, joins."""

from beatline.functions.classes import (CLASS_NAMES, CLASS_SYMBOLS, N_CLASSES, beat_class,
                                        class_names_frame)
from beatline.functions.parsing import (all_digits, annotation_fields, integer_text_value,
                                        is_integer_text)

__all__ = [
    "CLASS_NAMES", "CLASS_SYMBOLS", "N_CLASSES", "beat_class", "class_names_frame",
    "all_digits", "annotation_fields", "integer_text_value", "is_integer_text",
]
