-- Typographic characters made plain.
SELECT seq, replace(translate(name, '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS name, replace(translate(short_description, '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS short_description, replace(translate(description, '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS description
FROM companies
