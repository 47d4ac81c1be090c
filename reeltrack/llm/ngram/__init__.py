"""Score texts with a trigram language model stored as sharded, memory-mapped Elias-Fano tries."""
