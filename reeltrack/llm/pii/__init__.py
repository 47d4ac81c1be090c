"""PII detection using validated regex matches and a character-level BiLSTM-CRF."""
