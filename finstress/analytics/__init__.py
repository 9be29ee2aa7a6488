"""Analytics built on the models: user histories, spending patterns, score validation and sketches."""
