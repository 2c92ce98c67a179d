-- The labels that the baseline is fitted and tested on, with each milestone's cutoff.
-- uses: milestone_labels
SELECT *, max(unload) OVER (PARTITION BY milestone) - 365 AS cutoff FROM milestone_labels WHERE y > 10 AND y < 100
