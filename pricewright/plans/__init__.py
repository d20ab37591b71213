"""Jobs and reports for the laptop dataset, composed from the operators."""
