"""PII detection using fixed patterns, plus a semi-Markov CRF for entities they cannot match."""
