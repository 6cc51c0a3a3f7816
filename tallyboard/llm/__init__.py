"""Text and embedding preprocessing for language model training. No other tallyboard package depends on this."""
