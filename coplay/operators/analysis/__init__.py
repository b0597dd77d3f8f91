"""Study-specific analyses that apply the statistical operators to the analysis tables."""
