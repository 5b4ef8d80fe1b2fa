SELECT provider_id, display_name, category, website, phone FROM {{current_providers}}
