"""Named jobs built from the operators, one function per job."""
