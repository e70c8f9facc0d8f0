"""Text scoring with a count-based language model trained on a corpus. See ``language_model``."""
