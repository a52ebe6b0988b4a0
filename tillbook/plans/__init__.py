"""The data model as DataFrame plans: silver tables, facts, dimensions, the customer snapshot and marts."""
