"""Training-data operators: archives, filters, de-duplication, classifiers and tokenised output."""
