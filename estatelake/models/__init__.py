"""Statistical models: price prediction, price statistics, word vectors and topics."""
