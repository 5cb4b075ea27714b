"""Generic, skew-resistant DataFrame operators that avoid processing a hot key in a single task."""
