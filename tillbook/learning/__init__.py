"""Customer and demand models. Predictive models are trained up to a cutoff date and evaluated on later data."""
