"""Mix sources to target weights: ``targets`` allocates the size budget, and ``sampling`` samples the documents."""
