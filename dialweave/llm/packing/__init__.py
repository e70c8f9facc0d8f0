"""Pack documents into training sequences: ``tokens`` splits them into pieces, and ``sequences`` bin-packs those."""
