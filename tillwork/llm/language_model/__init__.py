"""A hidden Markov language model, trained on a corpus and used to score its documents."""
