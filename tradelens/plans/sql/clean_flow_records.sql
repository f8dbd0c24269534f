-- needs: flows
-- Current figures of the feed.
SELECT reporter, partner, flow, code, year, chapter, value, label, revision, received_at FROM flows
