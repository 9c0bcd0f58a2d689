"""Default timestamps for the entry points, fixed so that reruns are reproducible."""

from datetime import datetime

AS_OF = datetime(2024, 12, 1)

LEARN_MAPPINGS_BEFORE = datetime(2023, 10, 1)
LEARN_FILE_TYPES_BEFORE = datetime(2024, 9, 1)
LEARN_FAILURES_BEFORE = datetime(2024, 10, 1)
