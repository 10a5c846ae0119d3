"""Jobs composed from the operators: customer documents, counting words, reports."""
