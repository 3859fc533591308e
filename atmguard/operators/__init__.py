"""DataFrame-to-DataFrame operators: decoding, pairing, encoding and lateness."""
