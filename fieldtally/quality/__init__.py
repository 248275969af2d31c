"""Quality checks for suspicious interviews and invalid data, and the scores derived from them."""
