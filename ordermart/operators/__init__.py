"""DataFrame-to-DataFrame operators: cleaning, facts, marts, reports and analyses."""
